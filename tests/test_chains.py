"""Where chains of links end; all links are made up for the tests."""

from threadsense.operators.chains import chain_ends


def test_long_chain_and_loops(spark):
    chain = [(k, k - 1) for k in range(1, 3001)]
    loop = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    got = {tuple(r) for r in chain_ends(spark.createDataFrame(chain + loop + [(9000, 2999)], "node long, next long")).collect()}
    assert got == {(k, 0, k) for k in range(1, 3001)} | {(9000, 0, 3000)}
    assert chain_ends(spark.createDataFrame([], "node string, next string")).collect() == []
