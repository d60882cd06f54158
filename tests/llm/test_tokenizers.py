"""Test token counting and BPE against naive implementations and the tokenizers library."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_sorted_rows, read_table_rows
from vitrine.llm import bpe, jobs
from vitrine.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    load_word_pieces,
)


def count_greedy_pieces(word: str, vocabulary: set[str]) -> int:
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        candidate_ends = range(start + 1, len(word) + 1)
        match_ends = [
            end for end in candidate_ends if prefix + word[start:end] in vocabulary
        ]
        if not match_ends:
            return 0
        start, count = match_ends[-1], count + 1
    return count


@given(
    st.sets(st.from_regex(r"(##)?[abc]{1,4}", fullmatch=True), max_size=25),
    st.lists(st.text("abc", max_size=12), min_size=10),
)
def test_automaton_counts_match_greedy_tokenization(vocabulary, words):
    for pieces in (vocabulary, vocabulary | {"a", "b", "##a", "##b", "##c"}):
        automaton = LongestMatchAutomaton(pieces)
        assert [automaton.count(w) for w in words] == [
            count_greedy_pieces(w, pieces) for w in words
        ]


@pytest.fixture(scope="module")
def word_pieces() -> list[str]:
    return load_word_pieces(jobs.resolve_tokenizer_path(jobs.WORD_PIECE_FILE))


def make_word_piece_tokenizer(pieces: list[str]) -> Tokenizer:
    token_to_id = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(token_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def reference_token_counts(
    tokenizer: Tokenizer, text: str | None
) -> tuple[int, int, int]:
    encoded = tokenizer.encode(text or "")
    return len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)


def test_corpus_token_counts_match_reference(spark, small_tables, word_pieces):
    tokenizer = make_word_piece_tokenizer(word_pieces)
    texts = sorted(row[:2] for row in read_table_rows(small_tables, "documents"))
    counts_df = jobs.token_counts(spark, small_tables)
    assert collect_sorted_rows(counts_df) == [
        (doc_id, *reference_token_counts(tokenizer, text)) for doc_id, text in texts
    ]
    assert "Exchange" not in get_final_plan(counts_df)


def test_count_tokens_handles_edge_cases_and_preserves_other_columns(
    spark, word_pieces
):
    tokenizer = make_word_piece_tokenizer(word_pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        "don't—stop... $5 ##x \U00013000b",
        "ab" * 200,
        " ".join(random_words(60_000, 0)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    actual = count_tokens(docs, word_pieces).collect()
    assert len(actual) == len(rows) and any(row.n_unknown for row in actual)
    for row in actual:
        assert (row.n_words, row.n_tokens, row.n_unknown) == reference_token_counts(
            tokenizer, row.text
        )
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
    assert count_tokens(make_documents_df(spark, []), word_pieces).collect() == []
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, [None]), word_pieces), "n_tokens"
    ) == [(0,)]


def test_counts_very_long_word_without_truncation():
    automaton = LongestMatchAutomaton(["a", "##a", "##" + "a" * 999 + "b"])
    assert automaton.count("a" * 500_000) == 500_000


def test_loads_vocabulary_from_text_and_word_piece_json_files(tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##able\n")
    make_word_piece_tokenizer(["un", "##able"]).save(str(tmp_path / "pieces.json"))
    assert load_word_pieces(str(tmp_path / "pieces.txt")) == ["un", "##able"]
    assert load_word_pieces(str(tmp_path / "pieces.json")) == ["[UNK]", "un", "##able"]
    with pytest.raises(ValueError, match="no WordPiece"):
        load_word_pieces(jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def byte_pairs() -> tuple[bpe.BytePairTokenizer, Tokenizer]:
    path = jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE)
    return bpe.load_tokenizer(path), Tokenizer.from_file(path)


def test_corpus_encoding_matches_reference_and_round_trips(
    spark, small_tables, byte_pairs
):
    def compute_count_and_digests(text: str) -> tuple:
        ids = byte_pairs[1].encode(text, add_special_tokens=False).ids
        hash_inputs = (",".join(map(str, ids)), text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    texts = sorted(row[:2] for row in read_table_rows(small_tables, "documents"))
    expected = [(doc_id, *compute_count_and_digests(text)) for doc_id, text in texts]
    result_df = jobs.bpe_round_trip(spark, small_tables)
    assert collect_sorted_rows(result_df) == expected
    assert get_final_plan(result_df).count("both_ways") == 1


def test_edge_case_encoding_matches_reference_and_round_trips(spark, byte_pairs):
    tokenizer, reference_tokenizer = byte_pairs
    whitespace = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2028",
        "\u3000",
    ]
    fragments = [
        *whitespace,
        "a",
        "The",
        "'s",
        ".",
        "'",
        "1",
        "é",
        "茶",
        "🙂",
        "\u0558",
        "!",
    ]
    fragments += ["<|endoftext|>", "<|"]
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a" * 100_001,
        " " * 5000,
        " ".join(random_words(60_000, 0)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (3, "one"), (None, "no id")])
    )
    encoded_df = bpe.encode(docs.selectExpr("*", "'old' AS token_ids"), tokenizer)
    rows = bpe.decode(encoded_df, tokenizer, text_col="decoded").collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            row.token_ids
            == reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded, row.words) == (row.text or "", "words")


def test_empty_input_and_null_text_produce_no_tokens(spark, byte_pairs):
    def round_trip(texts: list) -> list:
        encoded_df = bpe.encode(make_documents_df(spark, texts), byte_pairs[0])
        return collect_sorted_rows(
            bpe.decode(encoded_df, byte_pairs[0]), "text", "token_ids"
        )

    assert round_trip([]) == []
    assert round_trip([None]) == [("", [])]


def test_decoding_invalid_token_ids_matches_reference(spark, byte_pairs):
    tokenizer, reference_tokenizer = byte_pairs
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(94, 256), 50256, 60000], k=6) for _ in range(500)
    ]
    id_sequences += [None, [None, -1, 64]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<int>")
    for row in bpe.decode(ids_df, tokenizer, ids_col="ids").collect():
        ids = [
            token_id
            for token_id in row.ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.text == reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(jobs.resolve_tokenizer_path("word_bpe_49k.json"))
