from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chemledger.llm import batches


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB é\t\n\x1c😀", max_size=30), max_size=12))
def test_chunked_tokenization_matches_whitespace_split(texts):
    actual = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "CHUNK_BYTES", 40)
        for chunk in batches.iter_text_chunks(pa.array(texts, pa.string())):
            vocabulary, indices, offsets = batches.tokenize(pc.ascii_lower(chunk))
            actual += pa.LargeListArray.from_arrays(
                offsets, vocabulary.take(indices)
            ).to_pylist()
    assert actual == [
        [w.decode() for w in (text or "").encode().lower().split()] for text in texts
    ]
