import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wattline.llm.workers import in_slices


@settings(deadline=None)
@given(st.lists(st.binary(max_size=30)), st.integers(1, 40))
def test_slices_preserve_texts_and_exceed_byte_limit_only_on_last_item(
    texts, slice_bytes
):
    def check_slice_size(batch: pa.Array) -> pa.Array:
        assert sum(map(len, batch.to_pylist()[:-1])) < slice_bytes
        return batch

    assert (
        in_slices(check_slice_size, slice_bytes)(
            pa.array(texts, pa.binary())
        ).to_pylist()
        == texts
    )
