import pytest
from tutorflow.functions.code_text import measure


def test_code_metrics_on_edge_texts():
    assert measure(None) == (None, None, None, None)
    assert measure("") == (0, 0, 0, 0)
    assert measure("SELECT a\r\nFROM t\n") == (17, 2, 4, 2)
    assert measure("with_x join\n\nx") == (14, 3, 3, 1)
