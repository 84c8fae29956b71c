from tests.oracle import assert_same
from tutorflow.plans import star


def test_revenue_by_region_matches_sql(spark, sf001):
    assert_same(star.revenue_by_region_1996(spark, sf001), sf001, star.REVENUE_BY_REGION_1996_SQL)


def test_revenue_by_region_smallest_scale(spark, sf0001):
    rows = {r.r_name: (r.n_lines, round(r.revenue, 4))
            for r in star.revenue_by_region_1996(spark, sf0001).collect()}
    assert rows["AFRICA"] == (190, 9618458.0009)
    assert rows["MIDDLE EAST"] == (234, 12680422.6452)


def test_revenue_by_region_on_odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    assert_same(star.revenue_by_region_1996(spark, d), d, star.REVENUE_BY_REGION_1996_SQL)
