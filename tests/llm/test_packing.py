import math
import zlib
from collections import Counter, defaultdict

import numpy as np

from salesmart.llm import jobs
from salesmart.llm.packing import assemble_sequences, balance_sequences, pack
from tests.llm.corpora import documents, edge_case_documents, records
from tests.support import rows


def sequences_of(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    return sequences


def test_piece_is_assigned_to_lowest_cost_sequence_with_capacity():
    # When the length-2 piece is assigned, sequence [3, 3] is longer than [5] but has a lower cost (24 vs. 30).
    assert [
        (piece, sequence)
        for piece, _, _, sequence, _ in balance_sequences([2, 3, 5, 3], 10, 1)
    ] == [
        (2, 0),
        (1, 1),
        (3, 1),
        (0, 1),
    ]
    assert balance_sequences([2, 3, 5, 3], 10, 0)[-1] == (0, 0, 2, 0, 5)


def test_piece_is_split_only_when_no_sequence_has_capacity():
    assert balance_sequences([7, 7, 6], 10, 0.1) == [
        (0, 0, 7, 0, 0),
        (1, 0, 7, 1, 0),
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]


def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, vocabulary, library_tokenizers
):
    corpus_df = documents(spark, edge_case_documents())
    tokenizer = library_tokenizers[jobs.BYTE_VOCABULARY]
    packed_df = pack(corpus_df, vocabulary, capacity=256, end_id=7, pool_pieces=200)
    pieces = records(packed_df)
    assert Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    ) == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, text in edge_case_documents()
        for ids in [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]]
        for position, token in enumerate(ids)
    )
    sequences = sequences_of(pieces)
    assert max(map(len, sequences.values())) == 256
    assert sum(256 - len(ids) for ids in sequences.values()) < 256 * math.ceil(
        len(pieces) / 200
    )
    padded = {
        sequence: ids + [-1] * (256 - len(ids)) for sequence, ids in sequences.items()
    }
    assert (
        dict(
            rows(
                assemble_sequences(packed_df, 256, pad_id=-1),
                "sequence_id",
                "input_ids",
            )
        )
        == padded
    )
    assert rows(
        pack(
            corpus_df.repartition(5),
            vocabulary,
            capacity=256,
            end_id=7,
            pool_pieces=200,
        )
    ) == rows(packed_df)


def test_empty_input(spark, vocabulary):
    assert (
        rows(assemble_sequences(pack(documents(spark, []), vocabulary, 16, 0), 16, 0))
        == []
    )


def test_job_checksums_match_reference_tokenizer(
    spark, small_extracts, library_tokenizers
):
    tokenizer = library_tokenizers[jobs.BYTE_VOCABULARY]
    corpus = rows(jobs.read_table(spark, small_extracts, "documents"), "doc_id", "text")
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in corpus
    }
    pieces = records(jobs.packed_pieces(spark, small_extracts))
    assert all(
        zlib.crc32(ids[row["doc_id"]][row["start"] :][: row["length"]])
        == row["ids_crc32"]
        for row in pieces
    )
    total_tokens = sum(map(len, ids.values()))
    assert sum(row["length"] for row in pieces) == total_tokens
    assert len({row["sequence_id"] for row in pieces}) == math.ceil(total_tokens / 1024)
