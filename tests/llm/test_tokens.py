"""Test BPE encoding, decoding and token counting against the `tokenizers` library."""

import json
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewatch.llm import arrays, bpe, pieces, queries, token_counts
from platewatch.llm.token_files import LibraryEncoder
from platewatch.llm.vocabulary import TokenizerFile, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    library_ids,
    library_tokenizer,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import make_df, get_sample_dir, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r'sdt1.<|>aZé\u00a0\u2003\u3000\x85\x1f€",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


def make_tokenizer_definition(merges: list[tuple[str, str]]) -> str:
    """Return the default tokenizer's JSON definition, rebuilt with the given BPE merges."""
    definition = json.loads(TokenizerFile().definition)
    tokens = dict.fromkeys(
        [*sorted(ByteLevel.alphabet()), *(left + right for left, right in merges)]
    )
    definition["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    return json.dumps(definition | {"added_tokens": []})


@pytest.fixture(scope="module")
def tools():
    tokenizer_file = TokenizerFile()
    counter = token_counts.TokenCounter(
        tokenizer_file.definition,
        token_counts.find_self_encoding_tokens(tokenizer_file.vocabulary),
    )
    return (
        bpe.BpeCodec(tokenizer_file.definition),
        counter,
        LibraryEncoder(tokenizer_file.definition),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_count_and_decode_match_reference_tokenizer(tools, texts):
    codec, counter, encoder = tools
    text_array = pa.array(["cut off", *texts])[1:]
    expected = [library_ids(text) for text in texts]
    assert codec.encode(text_array).to_pylist() == expected
    assert arrays.to_list_array(*encoder.encode(text_array)).to_pylist() == expected
    assert counter.count(text_array).tolist() == list(map(len, expected))
    assert codec.decode(codec.encode(text_array)).to_pylist() == texts


@pytest.mark.parametrize("seed", range(8))
def test_backtracking_is_exact_for_random_merges(seed):
    rng = Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 30:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    definition = make_tokenizer_definition(merges)
    texts = tokens + [
        "".join(rng.choices(tokens, k=rng.randint(2, 12))) for _ in range(400)
    ]
    expected = [
        encoding.ids for encoding in map(Tokenizer.from_str(definition).encode, texts)
    ]
    assert bpe.BpeCodec(definition).encode(pa.array(texts)).to_pylist() == expected
    counter = token_counts.TokenCounter(
        definition, token_counts.find_self_encoding_tokens(Vocabulary(definition))
    )
    assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_token_split_by_higher_priority_merge_is_not_self_encoding():
    self_encoding_tokens = token_counts.find_self_encoding_tokens(
        Vocabulary(make_tokenizer_definition([("b", "c"), ("a", "b"), ("ab", "c")]))
    )
    assert {token for token in self_encoding_tokens if len(token) > 1} == {b"bc", b"ab"}


def test_piece_cache_is_cleared_when_full():
    cache_misses = []
    cache = pieces.PieceCache(entries=3)

    def compute_lengths(missing: list[bytes]) -> list[int]:
        cache_misses.append(missing)
        return list(map(len, missing))

    batches = [[b"a", b"bb"], [b"bb", b"ccc"], [b"dddd"], [b"a", b"dddd"]]
    assert [cache.look_up(batch, compute_lengths) for batch in batches] == [
        [1, 2],
        [2, 3],
        [4],
        [1, 4],
    ]
    assert cache_misses == [[b"a", b"bb"], [b"ccc"], [b"dddd"], [b"a"]]


def test_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "lower_case.json"
    path.write_text(
        json.dumps(
            json.loads(make_tokenizer_definition([]))
            | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile(str(path))


def test_preserves_other_columns_for_edge_case_and_duplicate_rows(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    docs_df = add_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 3")).coalesce(1), "token_ids", "n_tokens"
    )
    result_rows = (
        token_counts.count_tokens(bpe.decode(bpe.encode(docs_df)), limit=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in result_rows] == sorted(
        [*range(len(EDGE_CASE_TEXTS)), 3]
    )
    for row in result_rows:
        text, ids = row.text or "", library_ids(row.text)
        assert (row.token_ids, row.decoded, row["_computed"], row["a.b"]) == (
            ids,
            text,
            "mine",
            "mine",
        )
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            len(ids),
            len(ids) > 1,
        )


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark):
    partial_char_ids = library_ids("日")[:1]
    id_lists = [None, [], [None, 64, -5, 99_999], [*partial_char_ids, 64, 50256]]
    decoded_df = bpe.decode(
        make_df(spark, "n int, token_ids array<int>", enumerate(id_lists)).coalesce(1)
    )
    expected = [
        "",
        "",
        "a",
        library_tokenizer().decode(id_lists[-1], skip_special_tokens=False),
    ]
    assert collect_sorted_tuples(decoded_df, "n", "decoded") == list(
        enumerate(expected)
    )


def test_queries_match_reference_tokenizer_on_sample_data(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.001")
    }
    ids = {doc_id: library_ids(text) for doc_id, text in texts.items()}

    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected_digests = [
        (
            doc_id,
            len(ids[doc_id]),
            sha256_hex(",".join(map(str, ids[doc_id]))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id in sorted(texts)
    ]
    assert (
        collect_sorted_tuples(queries.bpe_round_trip(spark, get_sample_dir("sf0.001")))
        == expected_digests
    )
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids[doc_id]), len(ids[doc_id]) > 1024)
        for doc_id in sorted(texts)
    ]
    assert (
        collect_sorted_tuples(
            queries.document_token_counts(spark, get_sample_dir("sf0.001"))
        )
        == expected_counts
    )
