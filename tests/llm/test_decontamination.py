from random import Random

import pytest

from reelwire.llm import queries
from reelwire.llm.decontamination import (
    find_best_match_end,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    records,
    collect_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "one two three four five six seven eight nine ten"


def compute_substring_edit_distances(pattern: list, text: list) -> list[int]:
    """Return the last row of the edit distance matrix, allowing a match to start at any position."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def test_bit_parallel_distance_matches_edit_matrix():
    rng = Random(1)
    for _ in range(400):
        pattern = rng.choices("abc", k=rng.choice([1, 2, 7, 64, 65, 90]))
        text = rng.choices("abcd", k=rng.randint(0, 100))
        distances = compute_substring_edit_distances(pattern, text)
        assert find_best_match_end(pattern, text) == (
            min(distances),
            distances.index(min(distances)),
        )


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(0, 9999), (10, 9999), (20, 500), (45, 9999)]
)
def test_contamination_search_matches_brute_force(spark, percent, block_bytes):
    rng = Random(percent)
    items = [rng.choices("abcde", k=rng.randint(1, 30)) for _ in range(25)]
    texts = []
    for _ in range(120):
        edited = list(rng.choice(items))
        for _ in range(rng.randint(0, 6)):
            position = rng.randint(0, len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choice(["", "a", "f"])
        padding = [rng.choices("abcde", k=rng.randint(0, 25)) for _ in range(2)]
        texts.append(padding[0] + edited + padding[1])
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min(compute_substring_edit_distances(item, text)))
        <= len(item) * percent // 100
    ]
    docs = documents(spark, *map(" ".join, texts))
    benchmark = create_df(spark, ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    matches_df = find_contamination(docs, benchmark, percent, block_bytes)
    assert_rows_equal(matches_df.select("doc_id", "item_id", "edits"), expected)
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, _, _ in expected}
    clean_df = drop_contaminated(docs, benchmark, percent, block_bytes)
    assert_rows_equal(clean_df.select("doc_id"), zip(clean_ids))


def test_edit_threshold_normalization_and_match_offsets(spark):
    docs = documents(
        spark,
        "😀 ONE, two\nthree-four five six seven eight nine Ten!",
        "x one two 3 four five six eight nine ten x",
        "x one two 3 four 5 six eight nine ten x",
        "one two three four five",
        "six seven eight nine ten",
        "他说天地玄黄宇宙洪荒日月盈昃吧",
    )
    items = create_df(
        spark, ITEMS_SCHEMA, (7, QUESTION), (8, "天地玄黄，宇宙大荒，日月盈昃")
    )
    expected = [(0, 7, 10, 0, 2, 51), (1, 7, 10, 2, 2, 40), (5, 8, 12, 1, 2, 14)]
    assert_rows_equal(find_contamination(docs, items), expected)


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 200_000)} {QUESTION}"
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, QUESTION),
        (4, long_text),
        (4, long_text),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", *rows), "item_id", "start"
    )
    items = create_df(
        spark, ITEMS_SCHEMA, (1, QUESTION), (1, QUESTION), (2, None), (3, ""), (4, "?")
    )
    matches_df = find_contamination(docs, items).select("doc_id", "item_id", "end")
    assert_rows_equal(
        matches_df,
        [(None, 1, len(QUESTION)), (4, 1, len(long_text)), (4, 1, len(long_text))],
    )
    assert_rows_equal(
        drop_contaminated(docs, items), [(*row, "item_id", "start") for row in rows[:3]]
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert_rows_equal(find_contamination(docs.limit(0), items), [])


def test_query_finds_all_exact_matches_in_one_pass(spark, sample_dir):
    result = queries.benchmark_matches(spark, sample_dir)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for item in records(sample_dir, "benchmark")
        for doc in records(sample_dir, "documents")
        if item["text"] in doc["text"]
    }
    assert exact_matches and exact_matches <= set(
        collect_rows(result.select("doc_id", "item_id"))
    )
