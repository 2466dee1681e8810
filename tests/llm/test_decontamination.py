from dqkit.llm.decontamination import contamination

# Made-up word lists.
ITEM = [f"w{k}" for k in range(13)]


def near(spark, item, texts):
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    return [(r["n_near"], r["n_hit"]) for r in contamination(docs, benchmark).orderBy("doc_id").collect()]


def test_a_copy_with_changed_words_is_near(spark):
    changed = lambda *places: [f"x{k}" if k in places else word for k, word in enumerate(ITEM)]
    # One changed word takes two of the twelve pairs away, and a near match may lack four.
    assert near(spark, ITEM, [changed(6), changed(3, 9), changed(2, 6, 10), ["y"] + changed(6)]) == [(1, 0), (1, 0), (0, 0), (1, 0)]


def test_near_matches_lie_within_one_window(spark):
    item = [f"w{k}" for k in range(40)]
    scattered = [word if k % 5 < 3 else f"x{k}" for k, word in enumerate(item)]
    assert near(spark, item, [scattered]) == [(0, 0)]
