from __future__ import annotations

import pytest

from playmart.llm.corpus import BROADCAST_SETTING
from tests.support import settings


@pytest.fixture
def without_broadcasts(spark, at_scale):
    """Disable broadcasts so that a small corpus exercises the large-corpus code paths."""
    with settings(spark, {BROADCAST_SETTING: "-1"}):
        yield
