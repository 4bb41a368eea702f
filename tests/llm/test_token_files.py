import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_TEXTS, prose, table
from tests.support import assert_rows_equal
from vigilake.errors import MissingInputError
from vigilake.llm import pieces, queries, token_files
from vigilake.llm.addressable_codes import AddressableCode, encode
from vigilake.llm.pieces import PieceEncoder, BroadcastTokenizer, get_tokenizer_path
from vigilake.llm.token_files import (
    open_token_file,
    read_manifest,
    read_token_files,
    lookup_tokens,
    write_token_files,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(
        [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000", *"asté́Σİ漢🙂'.,1—©"]
    ),
    max_size=30,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return PieceEncoder(Tokenizer.from_file(get_tokenizer_path(request.param)).to_str())


@pytest.fixture(scope="module")
def whole_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILENAME))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def assert_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=4))
def test_piece_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_tokenizer(encoder, texts)


def test_full_cache_and_bucket_collisions_preserve_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 500)
    monkeypatch.setattr(pieces, "CACHE_BUCKETS", 64)
    for seed in range(5):
        assert_matches_tokenizer(encoder, [prose(seed, 200)])


def test_rejects_tokenizer_with_cross_word_merges(spark, tmp_path):
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])).save(
        str(tmp_path / "across.json")
    )
    with pytest.raises(ValueError, match="across"):
        BroadcastTokenizer(spark, str(tmp_path / "across.json"))


@settings(deadline=None)
@given(
    st.integers(0, 3000),
    st.integers(0, 32),
    st.sampled_from([None, [32], [1, 3, 5, 7, 16]]),
    st.data(),
)
def test_addressable_code_round_trips_any_range(count, bits, widths, data):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)
    words = encode(values, widths)
    code = AddressableCode(lambda start, stop: words[start:stop])
    start, stop = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert code.read(0, count).tolist() == values.tolist()
    assert code.read(start, stop).tolist() == values[start:stop].tolist()


def test_addressable_code_compresses_small_ids_and_bounds_lookup_reads():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    words, read_sizes = encode(values), []
    code = AddressableCode(
        lambda start, stop: read_sizes.append(stop - start) or words[start:stop]
    )
    assert len(code.levels) > 1 and 64 * len(words) / len(values) < 9
    for index in (0, 511, 512, int(values.argmax()), len(values) - 1):
        read_sizes.clear()
        assert code[index] == values[index] and sum(read_sizes) <= 10 * len(code.levels)
    with pytest.raises(IndexError):
        code[len(values)]


def test_stored_tokens_query_matches_full_text_encoding(
    spark, corpus_dir, corpus_texts, whole_ids
):
    ids_by_doc = {
        doc_id: whole_ids(text) for doc_id, text in sorted(corpus_texts.items())
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids.tobytes()))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert_rows_equal(queries.stored_tokens(spark, str(corpus_dir)), expected)


def test_edge_case_rows_round_trip_across_files_after_task_retries(
    spark, tmp_path, whole_ids, monkeypatch
):
    rows = [
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, prose(1, 300_000)),
    ]
    docs_df = table(
        spark,
        [(*row, "own") for row in reversed(rows)],
        "doc_id long, text string, tokens string",
    )
    write_file = token_files._write_file
    get_task_context = token_files.TaskContext.get

    def write_then_fail_once(docs, location):
        write_file(docs, location)
        if get_task_context().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_files, "_write_file", write_then_fail_once)
    monkeypatch.setattr(token_files, "TEXT_BYTES_AT_ONCE", 1)
    write_token_files(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(queries.TOKENIZER_FILENAME),
        end_id=1,
        tokens_per_file=1,
    )

    encoded_docs = [whole_ids(text) for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, ids, offset in zip(rows, encoded_docs, offsets)
    ]
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    token_stream = np.concatenate(encoded_docs)
    manifest = read_manifest(spark, str(tmp_path)).collect()
    assert len(list((tmp_path / "files").iterdir())) > len(manifest) > 8
    for entry in manifest:
        with open_token_file(f"{tmp_path}/files/{entry.file}") as file:
            assert (
                file.tokens[entry.n_tokens // 2]
                == token_stream[entry.first_token + entry.n_tokens // 2]
            )


def test_looks_up_tokens_by_position_across_files(
    spark, tmp_path, whole_ids, monkeypatch
):
    texts = [prose(seed, 40) for seed in range(6)]
    monkeypatch.setattr(token_files, "TEXT_BYTES_AT_ONCE", 1)
    docs_df = table(spark, enumerate(texts))
    write_token_files(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(queries.TOKENIZER_FILENAME),
        end_id=1,
        tokens_per_file=1,
    )
    assert read_manifest(spark, str(tmp_path)).count() == len(texts)
    monkeypatch.setattr(token_files, "TOKENS_PER_FILE", 50)
    token_stream = np.concatenate([whole_ids(text) for text in texts]).tolist()
    lookup_rows = [
        (position, "own") for position in (None, 3, *range(-2, len(token_stream) + 2))
    ]
    assert_rows_equal(
        lookup_tokens(
            table(spark, lookup_rows, "position long, file string"), str(tmp_path)
        ),
        enumerate(token_stream),
    )


def test_empty_corpus_round_trips_and_rejects_overwrite(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        table(spark, []),
        str(tmp_path),
        get_tokenizer_path(queries.TOKENIZER_FILENAME),
        1,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, []),
            str(tmp_path),
            get_tokenizer_path(queries.TOKENIZER_FILENAME),
            1,
        )
