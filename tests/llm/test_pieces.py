import base64
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from airtraffic.llm import pieces
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    create_df,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(pieces.get_model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=pieces.get_model_path(), add_bos=True, add_eos=True
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=30) | st.text(" ▁athe.-=\n", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_texts(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_for_full_vocabulary_space_runs_and_long_words(
    model, library
):
    vocabulary = library.id_to_piece(list(range(model.size)))
    texts = [
        *vocabulary,
        "".join(vocabulary),
        "".join(vocabulary[::-1]).replace("▁", ""),
        "a" * 100_000,
        "<s></s><unk><0x41>",
    ]
    texts += [
        f"{char * count}x{char * count}"
        for char in " -="
        for count in (*range(40), 199, 200, 201, 5000)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_long_texts_without_spaces_are_encoded_without_heap_fallback(
    model, library, monkeypatch
):
    # Synthetic input: random Han characters and random bytes encoded as base64 and hex.
    rng = random.Random(0)
    han_text = "".join(chr(rng.randint(0x4E00, 0x5FFF)) for _ in range(20_000))
    texts = [
        han_text,
        base64.b64encode(rng.randbytes(20_000)).decode(),
        rng.randbytes(20_000).hex(),
    ]
    monkeypatch.delattr(pieces.PieceModel, "_merge_by_heap")
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 198, 172, 229, 153, 132, 259, 264, 28705]),
            max_size=7,
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_id_sequences(
    model, library, id_lists
):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(spark, model, library, packed):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a▁b",
        "\x00\t😀\U0010fffd",
        "same",
        "same",
        " ".join(generate_words(400_000, 0)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts], DOCUMENT_SCHEMA),
        "token_ids",
        "decoded",
    )
    result = pieces.decode(pieces.encode(docs, model, packed=packed), model)
    id_lists = library.encode([text or "" for text in texts])
    expected = [
        (struct.pack(f"<{len(ids)}I", *ids) if packed else ids, library.decode(ids))
        for ids in id_lists
    ]
    assert_same_rows(result.select("token_ids", "decoded"), expected)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert (
        to_sorted_tuples(
            pieces.decode(pieces.encode(docs.limit(0), model, packed=packed), model)
        )
        == []
    )


def test_rejects_model_with_normalisation_enabled(tmp_path):
    with open(pieces.get_model_path(), "rb") as model_file:
        # The appended protobuf field overrides the normaliser setting to remove extra whitespace.
        (tmp_path / "altered.model").write_bytes(
            model_file.read() + b"\x1a\x02\x20\x01"
        )
    with pytest.raises(ValueError, match="unnormalised"):
        pieces.PieceModel(str(tmp_path / "altered.model"))
