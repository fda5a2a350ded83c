import random

from pyspark.sql import functions as F

from ledgerflow.functions.hexcodec import hex_to_decimal_text, hex_to_double, hex_to_long, is_hex_quantity
from ledgerflow.functions.units import estimate_fee, gas_price_in_gwei, value_in_eth


def decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "h string")
    rows = df.select(hex_to_decimal_text(F.col("h")).alias("t"), hex_to_double(F.col("h")).alias("d"),
                     hex_to_long(F.col("h")).alias("l"), is_hex_quantity(F.col("h")).alias("ok")).collect()
    return rows


def test_bad_input_decodes_to_zero(spark):
    bad = [None, "", "0x", "0X", "0xzz", "0x1z", "0x1.8", "-0x1", "+1", "0x 1", "1_000", " 0x1", "0x1\n", "0x0x1"]
    for r in decode(spark, bad):
        assert (r.t, r.d, r.l, r.ok) == ("0", 0.0, 0, False)


def test_prefix_is_optional_and_case_free(spark):
    rows = decode(spark, ["0x5208", "0X5208", "5208", "0x0005208", "0xAbC", "0xabc"])
    assert [r.l for r in rows] == [21000, 21000, 21000, 21000, 2748, 2748]


def test_wide_amounts_are_exact(spark):
    rows = decode(spark, ["0xde0b6b3a7640000", "0x56bc75e2d63100000", "0x" + "f" * 64])
    assert rows[0].t == "1000000000000000000"
    assert rows[1].t == str(100 * 10 ** 18) and rows[1].d == 1e20
    assert rows[2].t == str(2 ** 256 - 1) and rows[2].d == float(2 ** 256 - 1)
    assert rows[1].l is None and rows[2].l is None


def test_counters_beyond_bigint_are_null(spark):
    rows = decode(spark, ["0x7fffffffffffffff", "0x8000000000000000", "0x00007fffffffffffffff"])
    assert [r.l for r in rows] == [2 ** 63 - 1, None, 2 ** 63 - 1]


def test_random_integers_match_python(spark):
    rng = random.Random(7)
    values = [rng.getrandbits(rng.choice([1, 8, 53, 63, 64, 65, 100, 128, 200, 256])) for _ in range(3000)]
    texts = [rng.choice(["0x", "0X", ""]) + format(v, rng.choice(["x", "X"])) for v in values]
    for v, r in zip(values, decode(spark, texts)):
        assert r.t == str(v)
        assert r.d == float(v)
        assert r.l == (v if v < 2 ** 63 else None)


def test_unit_conversions(spark):
    df = spark.createDataFrame([("0xde0b6b3a7640000", "0x4a817c800"), ("0x1", "0xc34f"),
                                ("0x0", "0x1c6bf52634000")], "v string, p string")
    rows = df.select(value_in_eth(hex_to_double(F.col("v"))).alias("eth"),
                     gas_price_in_gwei(hex_to_double(F.col("p"))).alias("gwei"),
                     estimate_fee(hex_to_double(F.col("p"))).alias("fee")).collect()
    assert (rows[0].eth, rows[0].gwei, rows[0].fee) == (1.0, 20.0, 0.00042)
    assert (rows[1].eth, rows[1].gwei, rows[1].fee) == (0.0, 0.0, 1e-9)
    assert (rows[2].gwei, rows[2].fee) == (500000.0, 10.5)
