"""Tests for the library. All rows they generate are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
