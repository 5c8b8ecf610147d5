"""License notices found through positions of their rarest words.

One pass over the text keeps the positions of licence vocabulary only. Document frequencies over all
documents then name each phrase's rarest word; its positions, moved by its place in the phrase, are the
candidate starts, and the other words must stand at the matching relative positions. A template is
reported when all its mandatory phrases are there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasum.llm.text_columns import fold_case, split_words
from terrasum.session import materialize

#: Phrase to label; every place of these phrases is counted.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further labels and the phrases that must all be present.
TEMPLATES = {
    "apache-2.0": ["apache license", "version 2 0"],
    "bsd": ["redistribution and use in source and binary forms"],
    "cc-by-nc": ["cc by nc"],
    "cc-by-sa": ["cc by sa"],
    "gpl-2.0": ["gnu general public license", "version 2"],
    "gpl-3.0": ["gnu general public license", "version 3"],
    "lgpl": ["gnu lesser general public license"],
    "mit-text": ["permission is hereby granted free of charge"],
    "mpl": ["mozilla public license"],
}
#: Everything but digits, letters and characters beyond ASCII.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHIFT = 1024


def license_notices(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per input row with its licence labels and where the notices stand.

    Returns the id, ``n_words``, ``places`` (sorted starts of all notice phrases, in words from 0),
    ``notice_labels`` and ``labels`` (sorted, distinct; the latter with the templates'), and ``score``:
    the largest share of a template's phrases that is present, each phrase weighted by the inverse
    document frequency of its rarest word. Null and empty texts have no words and no labels. Other
    columns are not read.
    """
    notices = NOTICES if notices is None else notices
    templates = {**{label: [phrase] for phrase, label in notices.items()}, **(TEMPLATES if templates is None else templates)}
    phrases = sorted({p for group in templates.values() for p in group})
    vocabulary = sorted({w for p in phrases for w in p.split()})
    if len(vocabulary) >= _SHIFT:
        raise ValueError(f"the phrases have {len(vocabulary)} different words; at most {_SHIFT - 1} can be indexed")
    code = {w: i for i, w in enumerate(vocabulary)}

    numbers = F.create_map(*[x for w, i in code.items() for x in (F.lit(w), F.lit(i))])
    posting = lambda w, i: F.when(w.isin(vocabulary), i.cast("bigint") * _SHIFT + F.element_at(numbers, w)).otherwise(F.lit(-1).cast("bigint"))
    found = docs.select(F.col(id_col).alias("id"), split_words(fold_case(F.col(text_col)), GAPS).alias("words"))
    found = materialize(found.select("id", F.size("words").cast("bigint").alias("n_words"), F.array_remove(F.transform("words", posting), -1).alias("postings")), "licence-words")

    # at most one row per word of the phrases
    used = found.select(F.explode(F.array_distinct(F.transform("postings", lambda x: x % _SHIFT))).alias("code")).groupBy("code").count()
    frequency = {r["code"]: r["count"] for r in used.collect()}
    n_docs = found.count()
    rarity = {w: math.log((n_docs + 1) / (frequency.get(code[w], 0) + 1)) + 1 for w in vocabulary}

    def starts(phrase: str) -> Column:
        words = phrase.split()
        rare = max(range(len(words)), key=lambda k: rarity[words[k]])
        anchors = F.filter("postings", lambda x: x % _SHIFT == code[words[rare]])
        at = F.transform(anchors, lambda x: F.floor(x / _SHIFT) - rare)
        for k, word in enumerate(words):
            if k != rare:
                at = F.filter(at, _stands(k, code[word]))
        return at

    found = found.select("id", "n_words", F.struct(*[F.when(F.size("postings") == 0, F.array().cast("array<bigint>")).otherwise(starts(p)).alias(f"p{i}") for i, p in enumerate(phrases)]).alias("at"))
    at = {p: F.col(f"at.p{i}") for i, p in enumerate(phrases)}
    weight = {p: max(rarity[w] for w in p.split()) for p in phrases}
    has = lambda label: _all([F.size(at[p]) > 0 for p in templates[label]])
    named = lambda labels: F.array_sort(F.array_compact(F.array(*[F.when(has(x), F.lit(x)) for x in labels])))
    share = lambda group: sum((F.when(F.size(at[p]) > 0, weight[p]).otherwise(0.0) for p in group), F.lit(0.0)) / sum(weight[p] for p in group)
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.array_sort(F.flatten(F.array(*[at[p] for p in notices]))).alias("places"),
        named(sorted(set(notices.values()))).alias("notice_labels"),
        named(sorted(templates)).alias("labels"),
        F.least(F.lit(1.0), F.greatest(*[share(group) for group in templates.values()])).alias("score"),
    )


def _stands(place: int, code: int):
    """Whether the word ``code`` stands ``place`` words after a start."""
    return lambda start: F.array_contains("postings", (start + place) * _SHIFT + code)


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the number and outermost places of the notices."""
    found = license_notices(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("notice_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
