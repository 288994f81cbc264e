import random
import re

import pytest

from paychron.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from paychron.llm.licenses import BLOCK_END_PATTERN, WORD_PATTERN, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)


def words(text):
    return re.findall(WORD_PATTERN, ascii_lower(text))


def find_template_matches(text, min_percent):
    start = 0
    for block in map(words, re.split(BLOCK_END_PATTERN, text or "")):
        for template_index, (_, notice) in enumerate(LICENSE_TEMPLATES):
            template_words = set(words(notice))
            if 100 * len(template_words & set(block)) >= min_percent * len(
                template_words
            ):
                yield start, template_index, len(template_words & set(block)) / len(
                    template_words
                )
        start += len(block)


def find_phrase_matches(text):
    text_words = words(text)
    for start in range(len(text_words)):
        for phrase, label in LICENSE_PHRASES.items():
            if text_words[start : start + len(phrase.split())] == phrase.split():
                yield {"start": start, "label": label}


@pytest.mark.parametrize("min_percent", [40, 75, 90, 100])
def test_prefilters_do_not_drop_matches(spark, min_percent):
    rng = random.Random(min_percent)

    # Deliberately drop about 10% of a notice's words to exercise partial matches.
    def make_partial_notice():
        sampled_words = [
            word
            for word in rng.choice(LICENSE_TEMPLATES)[1].split()
            if rng.random() < 0.9
        ]
        return " ".join(sampled_words) + rng.choice(
            [".\n", "\n", "\n\n", " cc by ", "!\r\n"]
        )

    texts = [
        "".join(make_partial_notice() for _ in range(rng.randrange(4)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 50_000)}.\nMIT license",
        "cc by " * 20_000,
    ]
    rows = records(scan_licenses(documents(spark, texts), min_percent=min_percent))
    for row, text in zip(rows, texts, strict=True):
        actual = [(m["start"], m["template"], m["containment"]) for m in row["matches"]]
        assert actual == list(find_template_matches(text, min_percent))
        assert row["places"] == list(find_phrase_matches(text))
        assert row["n_words"] == len(words(text))


def test_each_block_is_labelled_by_its_best_template(spark):
    expected = {
        "Text.\nLicensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 1),
        "This is licensed under the GNU Lesser General Public License.": (["lgpl"], 1),
        "# Permission is hereby granted, free of charge, to any\n# human obtaining a copy of this"
        " software and associated documentation files": (["mit"], 18 / 19),
        "© 2020. All rights reserved.": (["all-rights-reserved"], 1),
        "We knew all.\nThe rights.\nThe table was reserved.": ([], 0),
        "see the APACHE_LICENSE file": (["apache"], 0),
        "éapache license, mit licenses": ([], 0),
    }
    rows = records(scan_licenses(documents(spark, list(expected))))
    assert [(row["labels"], row["score"]) for row in rows] == list(expected.values())


def test_finds_every_repeated_notice_in_long_text(spark):
    docs = documents(spark, ["All rights reserved.\n\n\n" * 60_000])
    (row,) = records(scan_licenses(docs))
    assert [match["start"] for match in row["matches"]] == list(range(0, 180_000, 3))


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark):
    texts = [
        "All rights reserved",
        "nothing",
        "All rights reserved",
        "All rights reserved",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts, [None, None, 1, 1, 1]))
    rows = records(scan_licenses(docs), by=["doc_id", "score"])
    assert [row["score"] for row in rows] == [0, 1, 0, 1, 1]
    assert scan_licenses(documents(spark, [])).count() == 0
