import numpy as np
import pytest

from dqkit.llm import attention


@pytest.fixture
def texts():
    """Made-up ids in which each one mostly follows from the one before."""
    rng = np.random.default_rng(0)
    found = []
    for _ in range(300):
        ids = [int(rng.integers(60))]
        for _ in range(int(rng.integers(1, 80))):
            ids.append((ids[-1] * 7 + 3) % 60 if rng.random() < 0.8 else int(rng.integers(60)))
        found.append(np.array(ids))
    return found


def counted(texts, classes):
    counts = np.zeros((attention.CLASSES + 1, 60))
    for ids in texts:
        np.add.at(counts, (np.concatenate([[attention.PAD], classes[ids[:-1]]]), ids), 1)
    return counts


def test_every_subword_is_scored_once():
    for size in (1, attention.SCORED, attention.SCORED + 1, 100):
        rows = attention.windows(np.arange(size))
        scored = rows[:, -attention.SCORED :]
        assert scored[scored >= 0].tolist() == list(range(size))


def test_neighbours_equal_a_plain_count(texts):
    rows = attention.windows(max(texts, key=len))
    single = attention.frequent_places(np.bincount(np.concatenate(texts), minlength=60))
    expected = np.zeros((3 * attention.SINGLE, 60), int)
    for row in rows:
        for i, here in enumerate(row):
            for j, there in enumerate(row):
                if i != j and abs(i - j) < attention.LENGTH and here >= 0 and there >= 0 and single[there] >= 0:
                    side = {1: 0, -1: 1}.get(i - j, 2)
                    expected[attention.SINGLE * side + single[there], here] += 1
    assert (attention.neighbours(rows, single) == expected).all()


def test_neighbours_do_not_depend_on_how_many_are_counted_at_once(texts, monkeypatch):
    rows = np.concatenate([attention.windows(ids) for ids in texts])
    single = attention.frequent_places(np.bincount(np.concatenate(texts), minlength=60))
    whole = attention.neighbours(rows, single)
    for size in (7, 100):
        monkeypatch.setattr(attention, "COUNTED_AT_ONCE", size)
        assert (attention.neighbours(rows[:40], single) + attention.neighbours(rows[40:], single) == whole).all()


def test_learns_what_follows(texts):
    sample = np.concatenate([attention.windows(ids) for ids in texts[:250]])
    frequency = np.bincount(np.concatenate(texts[:250]), minlength=60)
    classes = attention.group_subwords(sample, frequency)
    model = attention.train(sample, classes, counted(texts[:250], classes), epochs=20)
    held_out = texts[250:]
    found = model.score(held_out)
    assert len(found) == sum(map(len, held_out))
    alone = np.log10(frequency / frequency.sum())[np.concatenate(held_out)]
    assert found.mean() > alone.mean() + 0.3


def test_probabilities_add_up_to_one(texts):
    sample = np.concatenate([attention.windows(ids) for ids in texts])
    classes = attention.group_subwords(sample, np.bincount(np.concatenate(texts), minlength=60))
    model = attention.train(sample, classes, counted(texts, classes), epochs=1)
    total = sum(10 ** model.score([np.array([5, 9, following])])[2] for following in range(60))
    assert total == pytest.approx(1, abs=0.02)


def test_scores_equal_the_network_and_a_plain_loop(texts):
    sample = np.concatenate([attention.windows(ids) for ids in texts])
    classes = attention.group_subwords(sample, np.bincount(np.concatenate(texts), minlength=60))
    model = attention.train(sample, classes, counted(texts, classes), epochs=2)
    ids = max(texts, key=len)
    rows = attention.windows(ids)
    known = np.where(rows >= 0, classes[rows], attention.PAD)
    log = model.forward(known[:, :-1])["log"]
    w, expected, network = model.weights, [], []
    for row, seen, found in zip(rows, known, log):
        x = [w["classes"][c] + w["places"][k] for k, c in enumerate(seen[:-1])]
        for k in range(attention.SCORED):
            at = attention.CONTEXT + k
            if row[at + 1] < 0:
                continue
            fits = {j: np.exp((x[at] @ w["query"]) @ (x[j] @ w["key"]) / attention.WIDTH**0.5) for j in range(at + 1) if j == at or seen[j] != attention.PAD}
            mixed = sum(fit * (x[j] @ w["value"]) for j, fit in fits.items()) / sum(fits.values())
            out = np.tanh(x[at] @ w["own"] + mixed @ w["mixed"] + w["bias"]) @ w["out"] + w["prior"]
            share = model.shares[seen[at], row[at + 1]]
            expected.append((out[seen[at + 1]] - np.log(np.exp(out).sum())) / np.log(10) + share)
            network.append(found[k, seen[at + 1]] / np.log(10) + share)
    assert model.score([ids]) == pytest.approx(expected, abs=1e-3)
    assert network == pytest.approx(expected, abs=1e-3)


def test_slopes_match_differences(texts):
    sample = np.concatenate([attention.windows(ids) for ids in texts])[:20]
    classes = np.arange(60) % attention.CLASSES
    model = attention.train(sample, classes, counted(texts, classes), epochs=1)
    model.weights = {name: value.astype(np.float64) for name, value in model.weights.items()}
    known = np.where(sample >= 0, classes[sample], attention.PAD)

    def loss():
        log, target = model.forward(known[:, :-1])["log"], known[:, attention.CONTEXT + 1 :]
        there = target < attention.CLASSES
        return -np.take_along_axis(log, np.minimum(target, attention.CLASSES - 1)[:, :, None], axis=2)[:, :, 0][there].mean()

    slopes = attention._slopes(model, known)
    for name, value in model.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        value[place] += 1e-5
        above = loss()
        value[place] -= 2e-5
        below = loss()
        value[place] += 1e-5
        assert (above - below) / 2e-5 == pytest.approx(slopes[name][place], rel=1e-2), name
