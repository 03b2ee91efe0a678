"""Token files, BPE and WordPiece counts match the `tokenizers` library."""

import hashlib
import json
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from lotline.errors import LotlineError
from lotline.llm import bpe, chunks, jobs
from lotline.llm.corpus import BYTE_BPE, SENTENCE_PIECES, resolve_tokenizer_path
from lotline.llm.texts import Texts
from lotline.llm.token_files import MANIFEST, Shard, read_token_files, write_token_files
from lotline.llm.word_pieces import PieceTrie, count_word_pieces, read_vocabulary
from lotline.operators.reshape import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.support.datasets import sorted_values, values

WORD_BPE = "word_bpe_49k.json"


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def build_word_piece_tokenizer(vocabulary: list[str]) -> Tokenizer:
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    model = models.WordPiece(
        token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def test_token_files_contain_every_document_in_id_order(spark, corpus_dir, tokenizer):
    rows = sorted(
        values(jobs.token_file_index(spark, corpus_dir)), key=lambda row: row[1]
    )
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    encoded = [
        (doc_id, [*encode_token_ids(tokenizer, text), 0]) for doc_id, text in docs
    ]
    expected = [(doc_id, len(ids), zlib.crc32(packed(ids))) for doc_id, ids in encoded]
    assert sort_rows((doc_id, size, crc) for doc_id, _, size, crc in rows) == sort_rows(
        expected
    )
    assert [row[1] for row in rows] == np.cumsum([0, *(row[2] for row in rows)])[
        :-1
    ].tolist()
    sort_keys = [(row[0] is None, row[0]) for row in rows]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name, end_id, width", [(BYTE_BPE, 50256, 2), (WORD_BPE, 70_000, 4)]
)
def test_shards_are_readable_with_numpy_memmap(
    spark, settings, tmp_path, name, end_id, width
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 20) for seed in range(40))]
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(texts)), "digest", "start", "name"
    )
    output_dir = tmp_path / "token files"
    write_token_files(docs_df, str(output_dir), resolve_tokenizer_path(name), end_id)
    (output_dir / "shard-0000000000-of-a-lost-executor.bin").write_bytes(b"half")

    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [[*encode_token_ids(reference, text), end_id] for text in texts]
    manifest = json.loads((output_dir / MANIFEST).read_text())
    names = [shard["name"] for shard in manifest["shards"]]
    assert len(names) > 3 and manifest["dtype"] == f"<u{width}"
    arrays = [
        np.memmap(output_dir / f"{name}.bin", manifest["dtype"], "r") for name in names
    ]
    assert np.concatenate(arrays).tolist() == [
        token for ids in expected for token in ids
    ]
    shards = [Shard.open(str(output_dir), name, manifest["dtype"]) for name in names]
    assert [
        shard[i].tolist() for shard in shards for i in range(len(shard))
    ] == expected
    stored = sorted_values(
        read_token_files(spark, str(output_dir)), "start", "packed_ids"
    )
    assert [ids for _, ids in stored] == list(map(packed, expected))
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), resolve_tokenizer_path(name), end_id
        )


@pytest.mark.parametrize("shard_tokens", [1, 700])
def test_one_task_writes_many_shards_of_bounded_size(
    spark, settings, tmp_path, tokenizer, shard_tokens
):
    settings(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(seed, 20) for seed in range(30))])
    ]
    rows += [(None, generate_text(1, 30))] * 9
    output_dir = str(tmp_path)
    write_token_files(
        documents(spark, rows),
        output_dir,
        resolve_tokenizer_path(BYTE_BPE),
        0,
        shard_tokens,
    )

    manifest = json.loads((tmp_path / MANIFEST).read_text())
    shards = [
        Shard.open(output_dir, shard["name"], manifest["dtype"])
        for shard in manifest["shards"]
    ]
    assert len(shards) > 5 and all(shard.offsets[-2] < shard_tokens for shard in shards)
    encoded = [[*encode_token_ids(tokenizer, text), 0] for _, text in rows]
    starts = np.cumsum([0, *map(len, encoded)])[:-1].tolist()
    stored = sorted_values(
        read_token_files(spark, output_dir), "start", "doc_id", "packed_ids"
    )
    assert stored == list(
        zip(starts, (row[0] for row in rows), map(packed, encoded), strict=True)
    )


def test_bpe_round_trip_matches_reference(spark, corpus_dir, tokenizer):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = encode_token_ids(tokenizer, text)
        outputs = packed(ids), tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(o).hexdigest() for o in outputs))
        )
    assert sorted_values(jobs.bpe_round_trip(spark, corpus_dir)) == sort_rows(expected)


def test_bpe_matches_reference_on_random_edge_cases(spark, tokenizer):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\v\x1c\x85\u00a0\u2028'st<é1.!-=_語",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    fragments += map(chr, rng.sample(range(0xE000, 0x20000), 10))
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [symbol * size for symbol in "-=. 0a\n" for size in range(1, 80)]
    ids = bpe.encode(col("text"), resolve_tokenizer_path(BYTE_BPE))
    actual = sorted_values(documents(spark, enumerate(texts)).select("doc_id", ids))
    assert actual == [
        (i, packed(encode_token_ids(tokenizer, text))) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("seed", range(30))
def test_merge_table_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(sorted(tokens))}
    merge_table = bpe.MergeTable(vocabulary, merges)
    reference = models.BPE(vocabulary, merges)
    for _ in range(200):
        text = "".join(rng.choices(tokens, k=rng.randrange(1, 9)))
        assert merge_table.encode(text) == [
            token.id for token in reference.tokenize(text)
        ]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer):
    rng = random.Random(2)
    rows = [rng.choices([*range(256), 262, 50256, 99_999], k=8) for _ in range(300)]
    df = create_local_dataframe(
        spark, enumerate([*map(packed, rows), None]), "id long, ids binary"
    )
    actual = sorted_values(
        df.select("id", bpe.decode(col("ids"), resolve_tokenizer_path(BYTE_BPE)))
    )
    expected = tokenizer.decode_batch(rows, skip_special_tokens=False)
    assert [text for _, text in actual] == [*expected, ""]


def test_bpe_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(LotlineError, match="byte-level"):
        bpe.encode(col("text"), resolve_tokenizer_path(WORD_BPE))


def test_pre_tokenization_of_latin_characters_matches_reference(spark, tokenizer):
    texts = [
        f"a{char} {char}b c{char}s{char}{char}é{char}"
        for char in map(chr, range(0x250))
    ]
    ids = bpe.encode(col("text"), resolve_tokenizer_path(BYTE_BPE))
    actual = sorted_values(
        documents(spark, enumerate(texts), partitions=1).select("doc_id", ids)
    )
    assert actual == [
        (i, packed(encode_token_ids(tokenizer, text))) for i, text in enumerate(texts)
    ]


def test_word_is_encoded_once_regardless_of_trailing_punctuation(tokenizer):
    cache_misses = []

    def encode(batch: list[str]) -> list[bytes]:
        cache_misses.extend(batch)
        return [packed(encode_token_ids(tokenizer, chunk)) for chunk in batch]

    data = b" word, word. word's text<|endoftext|>"
    encoder = chunks.ChunkEncoder(json.loads(tokenizer.to_str()), encode)
    actual = encoder(Texts(data, np.array([0, len(data)])))
    assert cache_misses == [" word", ",", ".", "'s", " text<|endoftext|>"]
    assert list(actual) == [packed(encode_token_ids(tokenizer, data.decode()))]


def test_chunk_cache_eviction_preserves_token_ids(monkeypatch, tokenizer):
    monkeypatch.setattr(chunks, "REMEMBERED_CHUNKS", 20)
    tokenizer_config = json.loads(tokenizer.to_str())
    encoder = chunks.ChunkEncoder(
        tokenizer_config,
        lambda batch: [packed(encode_token_ids(tokenizer, chunk)) for chunk in batch],
    )
    for seed in (1, 2, 1, 3, 2):
        data = generate_text(seed, 50).encode()
        actual = encoder(Texts(data, np.array([0, len(data)])))
        assert list(actual) == [packed(encode_token_ids(tokenizer, data.decode()))]


def test_word_piece_counts_match_reference(spark, corpus_dir):
    reference = build_word_piece_tokenizer(
        read_vocabulary(resolve_tokenizer_path(SENTENCE_PIECES))
    )
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        encoding = reference.encode(text or "")
        expected.append(
            (doc_id, len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0))
        )
    assert sorted_values(jobs.word_piece_counts(spark, corpus_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("seed", range(30))
def test_trie_with_failure_links_matches_greedy_word_piece(seed):
    rng = random.Random(seed)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    vocabulary = sorted({rng.choice(["", "##"]) + generate_word(5) for _ in range(60)})
    trie = PieceTrie(vocabulary)
    reference = build_word_piece_tokenizer(vocabulary)
    for text in (generate_word(14) for _ in range(300)):
        ids = reference.encode(text).ids
        assert trie.count(text) == (0 if ids == [0] else len(ids))


def test_reads_vocabulary_file_with_one_token_per_line(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n##a\n!\n")
    counts = count_word_pieces(
        col("text"), read_vocabulary(str(tmp_path / "vocab.txt"))
    )
    docs_df = documents(spark, [(1, "unaffable! unaf " + "un" + "a" * 200_000)])
    assert values(docs_df.select(counts.alias("c")).select("c.*")) == [
        (4, 3 + 1 + 1 + 200_001, 1)
    ]
