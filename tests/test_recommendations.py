import pytest

from tests.oracle import assert_same
from tutorflow.plans import recommendations as rec


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, base):
    d = f"{data_root}/{base}"
    assert_same(rec.next_course_recommendations(spark, d), d, rec.NEXT_COURSE_RECOMMENDATIONS_SQL)
