import random

import pytest

from almoner.llm.line_dedup import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import session_settings


def make_pages(count):
    """Return synthetic pages and each page's body without the boilerplate header and footer."""
    rng = random.Random(2)
    body_lines = [
        [random_text(rng, 12), "", f"{n} {-n} {n * 7}", random_text(rng, 30)]
        for n in range(count)
    ]
    names = ["".join(words(rng, 4)) for _ in range(count)]
    texts = [
        "\n".join(
            [f"Page {n} of {count}", *lines, f"Posted  by {name} in the main forum\r"]
        )
        for n, (lines, name) in enumerate(zip(body_lines, names, strict=True))
    ]
    return texts, ["\n".join(lines) for lines in body_lines]


def test_numbers_and_variable_tokens_become_wildcards(spark):
    texts, _ = make_pages(8)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        templates_df = find_recurring_templates(
            make_documents_df(spark, enumerate(texts))
        )
    assert {(row.template, row.n_documents) for row in templates_df.collect()} == {
        ("Page <*> of <*>", 8),
        ("Posted by <*> in the main forum", 8),
    }


def test_drops_only_recurring_lines(spark):
    texts, bodies = make_pages(8)
    rare_texts = ["Seen in only four documents"] * 4 + [
        "Many times in one document\n" * 9
    ]
    cleaned = collect_by_id(
        drop_recurring_lines(
            make_documents_df(spark, enumerate(texts + rare_texts + EDGE_CASE_TEXTS))
        )
    )
    assert [
        cleaned[n].text for n in range(len(cleaned))
    ] == bodies + rare_texts + EDGE_CASE_TEXTS
    assert [cleaned[n].n_dropped_lines for n in (0, 7, 8)] == [2, 2, 0]


def test_keep_first_preserves_lines_in_first_document(spark):
    rows = [(n, "A much copied\ntext") for n in range(3, 9)]
    cleaned = collect_by_id(
        drop_recurring_lines(make_documents_df(spark, rows), keep_first=True)
    )
    assert [cleaned[n].text for n in range(3, 9)] == ["A much copied\ntext"] + [""] * 5


def test_finds_templates_when_oversized_leaf_is_split(spark):
    texts, bodies = make_pages(900)
    tree = TemplateTree(min_documents=600, leaf_lines=100)
    cleaned = collect_by_id(
        drop_recurring_lines(make_documents_df(spark, enumerate(texts)), tree)
    )
    assert [cleaned[n].text for n in range(900)] == bodies


@pytest.mark.parametrize("leaf_lines", [20, 5_000])
def test_finds_rare_templates_regardless_of_leaf_size(spark, leaf_lines):
    rng = random.Random(4)
    unique_texts = [f"It was {random_text(rng, 8)}" for _ in range(600)]
    names = ["".join(words(rng, 4)) for _ in range(20)]
    below_threshold = [
        f"It was {name} that rang the bell at the gate" for name in names[:4]
    ]
    one_wildcard = [
        f"It was {name} who wrote this page for our readers" for name in names[4:9]
    ]
    three_wildcards = [
        f"It was {name} {name}s {name}n and kin last seen here" for name in names[9:]
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(unique_texts + below_threshold + one_wildcard + three_wildcards),
    )

    tree = TemplateTree(leaf_lines=leaf_lines)
    cleaned = collect_by_id(drop_recurring_lines(docs_df, tree))
    assert [
        cleaned[n].text for n in range(len(cleaned))
    ] == unique_texts + below_threshold + [""] * 16
    templates_df = find_recurring_templates(docs_df, tree)
    assert {(row.template, row.n_documents) for row in templates_df.collect()} == {
        ("It was <*> who wrote this page for our readers", 5),
        ("It was <*> <*> <*> and kin last seen here", 11),
    }


def number_to_word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


@pytest.mark.parametrize("leaf_lines", [20, 5_000])
def test_finds_all_templates_sharing_only_a_hot_segment(spark, leaf_lines):
    # Synthetic bylines: 200 forums with five each, one heavily skewed, and one below the threshold.
    sizes = {f"forum{number_to_word(n)}": 5 for n in range(200)} | {
        "lobby": 1_500,
        "attic": 4,
    }
    forums = [forum for forum, size in sizes.items() for _ in range(size)]
    texts = [
        f"Posted by user{number_to_word(n)} in {forum}"
        for n, forum in enumerate(forums)
    ]
    tree = TemplateTree(leaf_lines=leaf_lines)
    templates_df = find_recurring_templates(
        make_documents_df(spark, enumerate(texts)), tree
    )
    assert {(row.template, row.n_documents) for row in templates_df.collect()} == {
        (f"Posted by <*> in {forum}", size)
        for forum, size in sizes.items()
        if size >= 5
    }


def test_mines_templates_spread_across_many_slices(spark):
    # Synthetic bylines, spread so thinly that a slice rarely holds two from the same forum.
    texts = [
        f"Posted by user{number_to_word(n)} in forum{number_to_word(n % 30)}"
        for n in range(600)
    ]
    tree = TemplateTree(min_documents=20, leaf_lines=3)
    cleaned_df = drop_recurring_lines(make_documents_df(spark, enumerate(texts)), tree)
    assert [row.text for row in cleaned_df.collect()] == [""] * 600


def test_partial_hash_collision_does_not_merge_tokens(spark):
    # Synthetic bylines. The hashes of the two names collide in their low four bytes.
    names = ["userbbiae", "userihhgb"]
    texts = [
        f"Posted by {name} in forum{number_to_word(n)}" for n, name in enumerate(names)
    ]
    templates_df = find_recurring_templates(
        make_documents_df(spark, enumerate(texts)), TemplateTree(min_documents=2)
    )
    assert templates_df.collect() == []


def test_long_text_is_cleaned_without_truncation(spark):
    rng = random.Random(3)
    unique_lines = [random_text(rng, 9) for _ in range(30_000)]
    rows = [(0, "\nShare this\n".join(unique_lines))] + [
        (n, "Share this") for n in range(1, 5)
    ]
    assert collect_by_id(drop_recurring_lines(make_documents_df(spark, rows)))[
        0
    ].text == "\n".join(unique_lines)


def test_document_frequency_ignores_null_ids_and_duplicate_rows(spark):
    rows = [(None, "a\nb"), (1, "a\nb"), (1, "a\nb"), (2, "b")]
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, rows), TemplateTree(min_documents=2)
    )
    assert_same_rows(
        collect_rows(cleaned_df),
        [(None, "a\nb", 0), (1, "a", 1), (1, "a", 1), (2, "", 1)],
    )
