"""License detection with ordered signature rules.

A rule is a regular expression over words. It names one of its words in angle
brackets, the keyword: only where that word stands in a text is the rule
tried, on the words around it. Where detections overlap, one that lies within
another of the same or a better priority is dropped.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dqkit.llm.common import broadcast_if_small, identity, stored, words

DOCUMENT = ["key", "check"]
# So many other identifiers can stand before one in an SPDX expression; far more than any project names.
EARLIER = 99

# Licenses by label: the names that texts give them, in words.
LICENSES = """
0bsd: zero clause bsd
academic: academic free
agpl: gnu affero general public; affero general public; gnu agpl; agpl
apache: apache software; apache
apple: apple public source
artistic: perl artistic; artistic
boost: boost software; boost
bsd: new bsd; revised bsd; modified bsd; simplified bsd; original bsd; bsd( [234] clause)?
cc-by: creative commons attribution; cc by
cc-by-nc: creative commons attribution noncommercial; creative commons attribution non commercial; cc by nc
cc-by-nc-nd: creative commons attribution noncommercial noderivatives; cc by nc nd
cc-by-nc-sa: creative commons attribution noncommercial sharealike; cc by nc sa
cc-by-nd: creative commons attribution noderivatives; cc by nd
cc-by-sa: creative commons attribution sharealike; creative commons attribution share alike; cc by sa
cc0: creative commons zero; cc0
cddl: common development and distribution; cddl
cecill: cecill( [bc])?
cpl: common public
eclipse: eclipse public; eclipse distribution; epl
eupl: european union public; eupl
gfdl: gnu free documentation; gfdl
gpl: gnu general public; gnu gpl; gpl
ibm: ibm public
isc: internet systems consortium; isc
latex: latex project public; lppl
lgpl: gnu lesser general public; lesser general public; gnu library general public; gnu lgpl; lgpl
microsoft: microsoft public; microsoft reciprocal; ms pl; ms rl
mit: mit; expat; x11
mozilla: mozilla public; mpl
mulan: mulan permissive software; mulan psl
ncsa: university of illinois open source; ncsa
odbl: open database; odbl
odc-by: open data commons attribution
ofl: sil open font; open font; ofl
openssl: openssl
osl: open software; osl
php: php
postgresql: postgresql
python: python software foundation; python
qpl: q public
ruby: ruby
sleepycat: sleepycat
unicode: unicode
unlicense: unlicense
vim: vim
w3c: w3c software( notice and)?
wtfpl: do what the fuck you want to public; wtfpl
zlib: zlib libpng; zlib
zope: zope public
"""

# SPDX identifiers by label, in words and without their versions.
IDENTIFIERS = """
0bsd: 0bsd
academic: afl
agpl: agpl
apache: apache
apple: apsl
artistic: artistic; clartistic
boost: bsl
bsd: bsd [1-4] clause( (clear|patent|views|attribution|uc))?
cc-by: cc by
cc-by-nc: cc by nc
cc-by-nc-nd: cc by nc nd
cc-by-nc-sa: cc by nc sa
cc-by-nd: cc by nd
cc-by-sa: cc by sa
cc0: cc0
cddl: cddl
cecill: cecill( [bc])?
cpl: cpl
eclipse: epl
eupl: eupl
gfdl: gfdl
gpl: gpl
ibm: ipl
isc: isc
latex: lppl
lgpl: lgpl
microsoft: ms pl; ms rl
mit: mit; x11
mozilla: mpl
mulan: mulanpsl
ncsa: ncsa
odbl: odbl
odc-by: odc by
ofl: ofl
openssl: openssl
osl: osl
php: php
postgresql: postgresql
python: python; psf
qpl: qpl
ruby: ruby
sleepycat: sleepycat
unicode: unicode( (dfs|tou))?
unlicense: unlicense
vim: vim
w3c: w3c
wtfpl: wtfpl
zlib: zlib
zope: zpl
"""

# Passages of license texts and other notices.
PASSAGES = """
apache: unless required by applicable law or agreed to in writing software <distributed> under the license
apache: you may obtain a copy of the <license> at
apache: each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free <irrevocable> copyright license
apache: you must cause any modified files to carry <prominent> notices stating that you changed the files
boost: permission is hereby granted free of charge to any person or <organization> obtaining a copy of the software and accompanying documentation
bsd: <redistribution> and use in source and binary forms
bsd: <redistributions> of source code must retain the above copyright notice
bsd: <redistributions> in binary form must reproduce the above copyright notice
bsd: may be used to <endorse> or promote products derived from this software without specific prior written permission
eclipse: this program and the <accompanying> materials are made available under the terms of the eclipse
gpl: this program is free software you can <redistribute> it and or modify it
gpl: this program is distributed in the hope that it will be useful but without any <warranty>
gpl: you should have received a copy of the gnu general public <license>
isc: provided that the above copyright notice and this permission notice appear in all <copies>
isc: permission to use copy modify and or <distribute> this software for any purpose
lgpl: this library is free software you can <redistribute> it and or modify it
lgpl: this library is distributed in the hope that it will be useful but without any <warranty>
mozilla: this source code form is subject to the terms of the mozilla public <license>
mozilla: if a copy of the mpl was not <distributed> with this file
mit: permission is hereby <granted> free of charge to any person obtaining a copy
mit: the above copyright notice and this permission notice shall be included in all <copies>
public-domain: (dedicated to|released into|placed in|in) the public <domain>
proprietary: <proprietary> and confidential
unlicense: anyone is free to copy modify publish use compile sell or <distribute> this software
unlicense: this is free and unencumbered software released into the public <domain>
zlib: the origin of this software must not be <misrepresented>
zlib: altered source versions must be <plainly> marked as such
zlib: this software is provided as is without any express or implied <warranty>
"""

# Phrases that are counted wherever they stand, whatever else is detected there.
PHRASES = """
mit: mit <license>
apache: apache <license>
gpl: general public <license>
"""


def lines(block: str) -> list[tuple[str, str]]:
    """The label and the text of each line."""
    return [(label, text.strip()) for label, _, text in (line.partition(": ") for line in block.strip().splitlines())]


def rules() -> list[tuple[str, str, str, int, float, bool]]:
    """All rules in order: keyword, pattern, label, priority (1 is best), confidence, whether it is a counted phrase.

    The first group of a pattern is the part of the text that is detected.
    """
    numbers = "[0-9]+( [0-9]+)?( [0-9]+)?"
    version = f"( (version|v) ?| )?{numbers}( or later)?"
    made = [(f"({text})", label, 1, 0.9, True) for label, text in lines(PHRASES)]
    made += [(f"({text})", label, 1, 1.0 if label != "proprietary" else 0.5, False) for label, text in lines(PASSAGES)]
    # An identifier can stand in an expression, after others: MIT OR GPL-2.0-only WITH Classpath-exception-2.0 AND ...
    release = f"( {numbers})?( only| or later)?"
    known = "|".join(name for _, names in lines(IDENTIFIERS) for name in names.split("; "))
    other = f"(({known}){release} (with [0-9a-z]+ ([0-9a-z]+ )?(exception|note) ({numbers} )?)?(or|and) )".replace("(", "(?:")
    for label, names in lines(IDENTIFIERS):
        made += [(f"<spdx> license identifier {other}{{0,{EARLIER}}}({name}{release})", label, 1, 1.0, False) for name in names.split("; ")]
    for label, names in lines(LICENSES):
        for name in names.split("; "):
            made += [(f"((the )?{name} <{word}>({version})?)", label, 2, 0.9, False) for word in ("license", "licence")]
            made += [(f"(<{word}> under (the )?((terms|conditions) of the )?{name}({version})?)", label, 3, 0.8, False) for word in ("licensed", "licenced")]
    return [(re.search("<(.+?)>", text)[1], f"(?<![^ ]){text}(?![^ ])", *rest) for text, *rest in made]


def reach(table: list[tuple]) -> dict[str, tuple[int, int]]:
    """By keyword, how many words before and after it its rules can take in, or more."""
    found: dict[str, tuple[int, int]] = {}
    for word, pattern, *_ in table:
        before, after = pattern.removeprefix("(?<![^ ])").removesuffix("(?![^ ])").split(f"<{word}>")
        repeated = EARLIER if f"{{0,{EARLIER}}}" in after else 1
        most = found.get(word, (0, 0))
        found[word] = max(most[0], before.count(" ")), max(most[1], after.count(" ") * repeated)
    return found


def detections(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rule matches, and the number of words of each document row.

    Matches are ``key, check, label, first, last, priority, confidence, phrase``
    with places counted in words from 0; ``common.identity`` gives the key.
    """
    table = rules()
    fields = ("word", "pattern", "label", "priority", "confidence", "phrase")
    listed = F.lit(json.dumps([dict(zip(fields, rule)) for rule in table]))
    schema = "array<struct<word string, pattern string, label string, priority int, confidence double, phrase boolean>>"
    known = docs.sparkSession.range(1).select(F.inline(F.from_json(listed, schema)))
    last = F.coalesce(F.col("position") == F.size("words") - 1, F.lit(True))
    sizes = reach(table)
    before, after = (F.create_map(*[F.lit(x) for word, size in sizes.items() for x in (word, size[side])])[F.col("word")] for side in (0, 1))
    left = F.slice("words", F.greatest(F.lit(1), F.col("position") + 1 - before), F.least(F.col("position"), before))
    right = F.slice("words", F.col("position") + 2, after)
    gate = F.col("word").isin(sorted(sizes))
    places = stored(
        docs.select("doc_id", *identity(), words(F.col("text")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .where(gate | last)
        .select(
            "doc_id",
            *DOCUMENT,
            "position",
            F.when(gate, F.col("word")).alias("word"),
            F.when(gate, F.concat_ws(" ", left, F.concat(F.lit("<"), F.col("word"), F.lit(">")), right)).alias("around"),
            F.when(last, F.size("words")).alias("n_words"),
        )
    )
    count = lambda text: F.size(F.split(text, " ")) - 1
    found = (
        places.where(F.col("word").isNotNull())
        .join(F.broadcast(known), "word")
        .withColumn("match", F.expr("regexp_extract(around, pattern, 0)"))
        .where("match != ''")
        .withColumn("last", F.col("position") - count(F.substring_index("match", "<", 1)) + count(F.col("match")))
        .withColumn("first", F.col("last") - count(F.expr("regexp_extract(around, pattern, 1)")))
        .select(*DOCUMENT, "label", "first", "last", "priority", "confidence", "phrase")
        .distinct()
    )
    return found, places.where(F.col("n_words").isNotNull()).select("doc_id", *DOCUMENT, "n_words")


def without_contained(found: DataFrame) -> DataFrame:
    """Drop detections that lie within one of the same or a better priority; of equal places the best rule stays."""
    before = W.partitionBy(*DOCUMENT).orderBy("first", F.desc("last"), "priority", F.desc("confidence"), "label").rowsBetween(W.unboundedPreceding, -1)
    levels = sorted({rule[3] for rule in rules()})
    reach = {k: F.max(F.when(F.col("priority") == k, F.col("last"))).over(before) for k in levels}
    inside = reduce(lambda a, b: a | b, [(F.col("priority") >= k) & F.coalesce(reach[k] >= F.col("last"), F.lit(False)) for k in levels])
    return found.withColumn("inside", inside).where("not inside").drop("inside")


def license_report(docs: DataFrame) -> DataFrame:
    """Licenses named in each document, one row per row of ``docs``.

    ``phrases`` are the places of the counted phrases (``label, first``),
    ``labels`` what remains after overlaps are resolved together with the
    phrases' labels, and ``score`` the confidence of the surest detection, 0 for
    a document without any. Null and empty texts have no words and no labels.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found, counts = detections(docs)
    phrases = found.where("phrase").select(*DOCUMENT, "label", "confidence", F.col("first").alias("phrase_first"))
    kept = without_contained(found.where("not phrase")).select(*DOCUMENT, "label", "confidence", F.lit(None).cast("int").alias("phrase_first"))
    summary = phrases.union(kept).groupBy(*DOCUMENT).agg(
        F.array_sort(F.collect_list(F.when(F.col("phrase_first").isNotNull(), F.struct("phrase_first", "label")))).alias("phrases"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("confidence").alias("score"),
    )
    return counts.join(broadcast_if_small(summary, 100_000), DOCUMENT, "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "phrases", "labels", F.coalesce("score", F.lit(0.0)).alias("score")
    )
