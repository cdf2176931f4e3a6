"""The page and level values that the app writes to its activity log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAY = "NextSong"
UPGRADE_OFFER = "Upgrade"
UPGRADE_DONE = "UpgradeDone"
CLOSE_ACCOUNT = "CloseAccount"
CLOSE_ACCOUNT = "CloseAccount"
DISSATISFACTION_PAGES = ("Dislike", "Error", "Downgrade", "DowngradeDone")

FREE = "free"
PAID = "paid"


def is_play() -> Column:
    """Check whether an event is the start of a song play."""
    return F.col("page") == PLAY


def is_paid() -> Column:
    return F.col("level") == PAID
