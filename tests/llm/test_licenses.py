import re

import pytest

from dqkit.llm import licenses


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [set(r["labels"] or []) for r in licenses.license_report(docs).orderBy("doc_id").collect()]


def written(pattern):
    """A text that a rule's words match: the first of each choice, with all that is optional."""
    text = re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace("<", "").replace(">", ""))
    while "(" in text:
        text = re.sub(r"\(([^()|]*)[^()]*\)\??", r"\1", text)
    return text


@pytest.mark.parametrize("block, form", [("PASSAGES", "{}"), ("IDENTIFIERS", "SPDX-License-Identifier: {}-2.0"), ("LICENSES", "under the {} license version 2.0"), ("LICENSES", "licensed under the terms of the {}")])
def test_every_rule_finds_its_own_text(spark, block, form):
    rules = [(label, form.format(written(name))) for label, names in licenses.lines(getattr(licenses, block)) for name in names.split("; ")]
    found = labels(spark, [f"some words {text} more words" for _, text in rules])
    assert [rule for rule, there in zip(rules, found) if rule[0] not in there] == []


def test_spdx_rules_end_after_the_identifier(spark):
    texts = {
        "SPDX-License-Identifier: MIT and some portions under the BSD license": {"mit", "bsd"},
        "SPDX-License-Identifier: CC-BY-NC-4.0": {"cc-by-nc"},
        "SPDX-License-Identifier: MPL-2.0": {"mozilla"},
        "SPDX-License-Identifier: EPL-2.0 // licensed code": {"eclipse"},
        "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT) AND Apache-2.0": {"gpl", "mit", "apache"},
        "SPDX-License-Identifier: MIT Copyright Python and Ruby": {"mit"},
    }
    assert labels(spark, texts) == list(texts.values())


def test_long_spdx_expressions(spark):
    assert labels(spark, ["SPDX-License-Identifier: " + " OR ".join(["MIT"] * 60 + ["Apache-2.0"])]) == [{"mit", "apache"}]


def test_rights_reserved_is_no_license(spark):
    assert labels(spark, ["Copyright 2020 Someone. All rights reserved.", None, ""]) == [set(), set(), set()]


def test_common_licenses_are_known_by_several_passages():
    named = [label for label, _ in licenses.lines(licenses.PASSAGES)]
    assert all(named.count(label) > 1 for label in ("apache", "bsd", "gpl", "isc", "lgpl", "mit", "mozilla", "unlicense", "zlib"))
