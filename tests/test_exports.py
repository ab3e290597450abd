import json
import os

import pytest

from harrow.models import exports
from harrow.plans.feature_jobs import accounts


def test_only_complete_exports_are_read(scratch):
    with pytest.raises(FileNotFoundError):
        exports.latest_export(scratch)
    first, one = exports.begin_export(scratch)
    second, two = exports.begin_export(scratch)
    third, three = exports.begin_export(scratch)
    assert (first, second, third) == (1, 2, 3)
    exports.complete_export(two)
    assert exports.latest_export(scratch) == (2, two)
    exports.complete_export(one)
    assert exports.latest_export(scratch) == (2, two)
    exports.complete_export(three)
    assert exports.latest_export(scratch) == (3, three)
