"""Chat volume, leaderboards, levels and badges on a small hand-made chat set."""

import datetime as dt

import pytest

from roomlens.operators import audience, period

from collected import rows

# Invented chat log lines: uid->nickname->level->text->badge->badge_level.
CHAT_LINES = [
    "1->ann->10->主播 加油->owl->3",
    "1->ann->10->加油 666->owl->4",
    "1->ann->13->left->right->fox->1",
    '1->anne->13->"quoted->fox->1',
    "2->bob->5->->NONE->0",
    "2->bob->5->主播 了->NONE->0",
    "3->ann->8->hello->owl->7",
    "4->dee->20->加油->owl->1",
    "5->eve->9->gg->elk->2",
    "6->fay->16->gg->NONE->0",
]


def test_clean_text_strips_unicode_space(spark):
    # Made-up texts with tabs, an ideographic space and a replacement character.
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1, "a�b", "\t　hi there 　"),
                                (1, dt.date(2024, 1, 1), 2, "c", "�x ")],
                               "room_id bigint, day date, seq bigint, nickname string, text string")
    assert rows(audience.clean_text(df), "nickname", "text") == [("ab", "hi there"), ("c", "x")]
