import pyarrow as pa

from tests.rows import evaluate
from tillhouse.functions.packing import packed, make_unpacker


def test_packing_round_trips_and_encodes_small_deltas_in_one_byte(spark):
    arrays = [[0, 127, 255], [], [5, 2**62], list(range(1000, 1100)), []]

    blobs = evaluate(spark, packed, arrays, "array<long>")

    values, sizes = make_unpacker()(pa.array(blobs, pa.binary()))
    assert list(map(len, blobs)) == [4, 0, 10, 101, 0]
    assert values.tolist() == sum(arrays, []) and sizes.tolist() == list(
        map(len, arrays)
    )
