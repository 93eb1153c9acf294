import random
import re
import textwrap
from pathlib import Path

import pytest

from starcast.llm.licences import (
    Template,
    built_in_templates,
    read_templates,
    scan_licences,
)
from starcast.llm.licences.templates import LICENCES, LICENCE_TEXTS
from tests.builders import get_executed_plan, make_df
from tests.compare import assert_same_rows
from tests.llm import corpus


def detect_licence_names(spark, texts, **options) -> list[list[str]]:
    scanned_rows = scan_licences(
        corpus.documents(spark, enumerate(texts)), **options
    ).collect()
    return [[match.licence for match in row.licences] for row in sorted(scanned_rows)]


def bigrams(text: str) -> set[tuple]:
    words = re.findall("[a-z0-9]+", text.lower().replace("licenc", "licens"))
    return set(zip(words, words[1:]))


def test_detects_notices_headers_and_full_licence_texts(spark):
    filler = corpus.generate_text("ta ri mo", 100_000, 0)
    header = textwrap.indent(textwrap.fill(LICENCE_TEXTS["GPL-2.0"][0], 50), "# ")
    cases = {
        f"{filler}\nReleased under the MIT Licence.": ["MIT"],
        "Copyright 2020 Nobody. ALL RIGHTS RESERVED. Page 3": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"# a made-up program\n#\n{header}\n#\n{filler}": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under CC BY-NC 4.0.\r\n// SPDX-License-Identifier: ISC": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        "Copyright (c) Nobody\n" + LICENCE_TEXTS["BSD-2-Clause"][0]: ["BSD-2-Clause"],
        "Copyright (c) Nobody\n" + LICENCE_TEXTS["BSD-3-Clause"][1]: ["BSD-3-Clause"],
        "The pub is licensed under the old rules, and all tables are reserved.": [],
    }
    assert detect_licence_names(spark, [*cases, *corpus.EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *([] for _ in corpus.EDGE_CASE_TEXTS),
    ]


def test_detects_long_licence_texts_without_a_notice(spark):
    licences = ["CC0-1.0", "LGPL-3.0"]
    licence_dir = Path(__file__).parent / "licence_texts"
    texts = [(licence_dir / f"{licence}.txt").read_text() for licence in licences]
    single_line_texts = [" ".join(text.split()) for text in texts]
    assert (
        detect_licence_names(spark, texts + single_line_texts)
        == [[licence] for licence in licences] * 2
    )


def test_distinguishes_every_licence_by_its_text(spark):
    filler = corpus.generate_text("ta ri mo", 500, 0)
    texts = [
        f"{filler}\n\n{textwrap.fill(LICENCE_TEXTS[name][-1])}\n\n{filler}"
        for name in LICENCES
    ]
    assert detect_licence_names(spark, texts) == [[name] for name in LICENCES]


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_matches_multi_paragraph_header_comment_as_one_block(spark, newline):
    paragraphs = re.split(
        r" (?=[12]\. |This software)", LICENCE_TEXTS["BSD-2-Clause"][0]
    )
    header = "\n#\n".join(
        textwrap.indent(textwrap.fill(text), "# ") for text in paragraphs
    )
    source_code = f"{header}\n\n{' '.join(corpus.words(500, 'code'))}"
    assert detect_licence_names(spark, [source_code.replace("\n", newline)]) == [
        ["BSD-2-Clause"]
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    templates = built_in_templates()
    rng = random.Random(0)
    template_bigrams = [
        (template.licence, bigrams(template.text)) for template in templates
    ]
    texts, expected = [], []
    # Deliberately corrupt the templates by truncating them and by dropping and adding words.
    for doc_id, template in enumerate(rng.choices(templates, k=400)):
        words = [
            word for word in re.findall(r"\w+", template.text) if rng.random() > 0.05
        ]
        texts.append(
            " ".join(words[rng.randrange(4) :] + corpus.words(rng.randrange(3), doc_id))
        )
        doc_bigrams = bigrams(texts[-1])
        neg_dice, licence = min(
            (-2 * len(doc_bigrams & b) / (len(doc_bigrams) + len(b)), name)
            for name, b in template_bigrams
        )
        expected += [(doc_id, licence, -neg_dice)] * (-neg_dice >= min_dice)
    scanned_df = scan_licences(
        corpus.documents(spark, enumerate(texts)), min_dice=min_dice
    )
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "inline(licences)").drop("terms"), expected
    )
    assert 50 < len(expected) < 400


def test_reads_templates_from_files(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text("You may do as you please on weekdays.")
    templates = read_templates(spark, str(tmp_path))
    texts = ["you may do as you please on Mondays", "All rights reserved."]
    assert detect_licence_names(spark, texts, templates=templates) == [
        ["Made-Up-1.0"],
        [],
    ]
    assert detect_licence_names(spark, texts, templates=[]) == [[], []]


def test_scan_uses_no_shuffle_join_or_python_udf(spark):
    templates = [Template("X", "unknown", "a b")]
    duplicates_df = make_df(spark, [(None, "a b")] * 2, "doc_id long, text string")
    docs = corpus.with_clashing_columns(duplicates_df)
    scanned_df = scan_licences(docs.coalesce(1), templates)
    assert not re.search("Exchange|Python|Arrow|Join", get_executed_plan(scanned_df))
    assert scanned_df.filter("licences[0].dice = 1").count() == 2
    corpus.assert_extra_columns_preserved(scanned_df)
    assert scan_licences(docs.limit(0), templates).collect() == []
