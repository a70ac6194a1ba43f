"""The column-wise transform and the removal of repeats, against brute force."""

from __future__ import annotations

import hashlib
import os
import sys
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from ridemix.llm import bwt, queries
from ridemix.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    records,
    collect_sorted_rows,
    settings,
)


def without_repeats(
    texts: list[str | None], window: int
) -> list[tuple[int, int, bytes]]:
    """Per text its bytes, its removed runs and what is left."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[at : at + window] for at in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(string for own in windows for string in own)
    results = []
    for data, own in zip(encoded, windows):
        removed = np.zeros(len(data), bool)
        for at, string in enumerate(own):
            if counts[string] > 1:
                removed[at : at + window] = True
        runs = np.count_nonzero(np.diff(removed, prepend=False, append=False)) // 2
        results.append(
            (len(data), runs, np.frombuffer(data, np.uint8)[~removed].tobytes())
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    result = remove_repeated_substrings(documents(spark, rows), window, **options)
    expected = without_repeats([text for _, text, _ in rows], window)
    assert_same_rows(
        collect_sorted_rows(
            result.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
        ),
        [(row[0], *figures) for row, figures in zip(rows, expected)],
    )


@pytest.fixture(scope="module")
def round_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("rounds")


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 98, 255]), max_size=14).map(bytes), min_size=1
    ),
    st.sampled_from([1, 3, 255]),
)
def test_transform_equals_that_of_sorted_suffixes(round_folder, strings, limit):
    strings.sort(key=len, reverse=True)
    suffixes = sorted(
        (string[at:], owner, at)
        for owner, string in enumerate(strings)
        for at in range(len(string) + 1)
    )
    transform = bwt.build_bwt(
        strings, limit, bwt.RoundFiles(LocalFileSystem(), str(round_folder))
    )
    before = [
        strings[owner][at - 1] if at else bwt.END_MARKER for _, owner, at in suffixes
    ]
    common = [
        len(os.path.commonprefix([one[0], other[0]]))
        for one, other in pairwise(suffixes)
    ]
    ranks = sorted((entry[1:], rank) for rank, entry in enumerate(suffixes) if entry[0])
    assert transform.symbols.tolist() == before
    assert transform.common.tolist() == [0, *(min(length, limit) for length in common)]
    assert transform.ranks(np.array(list(map(len, strings)))).tolist() == [
        at for _, at in ranks
    ]
    assert not any(round_folder.iterdir())


def test_transform_of_long_strings_does_not_sort_all_cells_for_each_column(tmp_path):
    random, sorted_values = Random(2), []
    source = bytes(random.choices([0, 97, 98, 99, 255], [1, 30, 9, 3, 1], k=3000))
    starts = (random.randrange(2700) for _ in range(60))
    strings = sorted(
        (source[at : at + random.randint(200, 299)] for at in starts), key=len
    )[::-1]

    def count_sorted(_frame, event, function):
        if event == "c_call" and function.__name__ in ("sort", "argsort"):
            sorted_values.append(len(function.__self__))

    profiler = sys.getprofile()
    sys.setprofile(count_sorted)
    try:
        transform = bwt.build_bwt(
            strings, 200, bwt.RoundFiles(LocalFileSystem(), str(tmp_path))
        )
    finally:
        sys.setprofile(profiler)

    suffixes = sorted(
        (string[at:], owner, string[at - 1] if at else bwt.END_MARKER)
        for owner, string in enumerate(strings)
        for at in range(len(string) + 1)
    )
    common = [
        len(os.path.commonprefix([one[0], other[0]]))
        for one, other in pairwise(suffixes)
    ]
    assert transform.symbols.tolist() == [before for *_, before in suffixes]
    assert transform.common.tolist() == [0, *(min(length, 200) for length in common)]
    assert 0 < sum(sorted_values) < 30 * len(suffixes)


def test_long_repeats_go_and_everything_else_stays(spark):
    random = Random(0)
    passage = generate_text(random, 80)
    exact = "q" + "".join(random.choices("ab", k=199))
    short = "w" * 199
    texts = [
        *(
            f"{generate_text(random, 40)} {passage} {generate_text(random, 40)}"
            for _ in range(3)
        ),
        *(f"{mark}{exact}{mark}" for mark in "12"),
        *(f"{mark}{short}{mark}" for mark in "34"),
        *("k" * 200, "j" * 201, "ha " * 300, "é" * 150),
        (half := generate_text(random, 50)) + generate_text(random, 30) + half,
        *(exact[:100], exact[100:], passage[:250], passage[:250]),
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts) + make_edge_case_rows(), 200
    )


def test_crowded_anchors_are_split_without_losing_a_repeat(spark):
    random = Random(1)

    def noise(size: int) -> str:
        return "".join(random.choices("ab", k=size))

    texts = [f"{noise(20)}a common passage{noise(20)}" for _ in range(150)]
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_brute_force(
            spark, make_document_rows([*texts, texts[0]]), 24, max_variants=3
        )


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_standard_run_equals_brute_force(spark, sample_dir):
    small_dir = os.path.join(os.path.dirname(sample_dir), "sf0.001")
    docs = records(small_dir, "documents")
    expected = [
        (doc["doc_id"], size, size - len(kept), runs, hashlib.sha256(kept).hexdigest())
        for doc, (size, runs, kept) in zip(
            docs, without_repeats([d["text"] for d in docs], 200)
        )
    ]
    assert_same_rows(
        collect_sorted_rows(queries.repeated_strings(spark, small_dir)), expected
    )
