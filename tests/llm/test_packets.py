import numpy as np
import pytest

from orderloom.llm.packets import pack_by_destination, pack, unpack

EXTREMES = np.array([-(2**63), -1, 0, 255, 256, 2**63 - 1])


@pytest.mark.parametrize(
    "values",
    [
        EXTREMES,
        EXTREMES[::-1],
        EXTREMES[[0, -1]],
        np.arange(0),
        np.zeros((0, 3), np.int64),
        np.arange(600).reshape(10, 20, 3).T ** 3,
    ],
)
def test_pack_unpack_round_trip(values):
    (unpacked,) = unpack([pack(values)] * 2)
    assert np.array_equal(unpacked, np.concatenate([values, values]))


def test_pack_by_destination_preserves_record_order():
    packets = pack_by_destination(np.array([7, 0, 7, 0, 3]), np.array([9, 8, 7, 6, 5]))
    by_destination = {
        destination: unpack([packet])[0].tolist() for destination, packet in packets
    }
    assert by_destination == {0: [8, 6], 3: [5], 7: [9, 7]}
    assert not list(pack_by_destination(np.arange(0), np.arange(0)))


def test_packing_stays_compact_with_few_outliers():
    values = np.random.default_rng(0).integers(0, 1 << 16, 10_000)
    values[:9] = [*EXTREMES, 2**24 - 2, 2**24 - 1, 2**24]
    packet = pack(values)
    assert np.array_equal(*unpack([packet]), values) and len(*packet) < 2.05 * len(
        values
    )
