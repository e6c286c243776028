"""Library test suite. Set ``TEST_DATA_DIR`` to the folder containing the supplied test tables."""

import pytest

pytest.register_assert_rewrite("tests.support")
