"""Exported document collections: one JSON document per row, parsed by declared paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqkit.functions.jsonpath import field, starts_object
from dqkit.functions.written import written_fields

PARSED = "_parsed"
WRITTEN = "_written"


def parse_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add the parsed document (a variant) and whether the line is one complete JSON object.

    The parse is produced by a one-row generator so that it is computed once
    per line: a filter on the result stays above the generator instead of
    being pushed below it with the parse copied into its condition.
    """
    text = F.col(doc_col)
    member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    staged = docs.select("*", F.inline(F.array(F.struct(member.alias("_member")))))
    # The element form is parsed only for lines the member form accepted.
    ok = F.col("_member").isNotNull() & starts_object(text) & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return staged.select(
        *docs.columns,
        F.when(ok, F.try_variant_get(F.col("_member"), "$.k", "variant")).alias(PARSED),
        F.coalesce(ok, F.lit(False)).alias("is_document"),
    )


def read_document_lines(spark, path: str, collection: str) -> DataFrame:
    """A JSON Lines export (one document per line) as ``doc_key, collection, doc``.

    The lines are read as text, so a line that does not parse is kept (and
    later quarantined) instead of being dropped by a lenient reader; the key
    is the document's ``_id`` as text when the line parses.
    """
    lines = spark.read.text(path).select(F.col("value").alias("doc"))
    parsed = parse_documents(lines)
    return parsed.select(
        F.coalesce(object_id(F.col(PARSED)), F.lit(None).cast("string")).alias("doc_key"),
        F.lit(collection).alias("collection"),
        "doc",
    )


def object_id(v: Column) -> Column:
    """The document id as text: an ObjectId's hex, else the string or number itself."""
    idv = field(v, "_id")
    return F.coalesce(F.try_variant_get(idv, "$['$oid']", "string"), F.try_variant_get(idv, "$", "string"))


def with_fields(docs: DataFrame, paths: list[str], doc_col: str = "doc") -> DataFrame:
    """Add the fields at dotted ``paths`` as written: one array of texts, null for a line that is not a JSON object.

    As in :func:`parse_documents`, a one-row generator keeps filters from
    repeating the parse.
    """
    return docs.select("*", F.explode(F.array(written_fields(F.col(doc_col), paths))).alias(WRITTEN))


def quarantine(parsed: DataFrame, keep: list[str], doc_col: str = "doc") -> DataFrame:
    """Lines that are not one complete JSON object, with the length of their text."""
    return parsed.filter(~F.col("is_document")).select(*keep, F.length(doc_col).alias("doc_length"))
