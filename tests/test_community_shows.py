"""Highlights and yearly reports agree with simpler queries over the same rows."""

from collections import Counter

import duck

from roomlens.operators import shows
from roomlens.plans import jobs


def test_highlight_moments(spark, sf001):
    got = jobs.highlight_moments(spark, sf001).collect()
    want = duck.connect(sf001).execute(shows.MOMENTS_SQL).fetchall()
    assert duck.table([r[:6] for r in got]) == duck.table(want)
    assert all(len(r.words) <= 5 and [w.n for w in r.words] == sorted((w.n for w in r.words), reverse=True) for r in got)
    assert any(r.words for r in got) and any(r.gifts for r in got)


def test_yearly_report_adds_up(spark, sf001):
    got = jobs.yearly_report(spark, sf001).collect()
    want = Counter()
    for r in jobs.message_count(spark, sf001).collect():
        want[r.room_id, r.day.year] += r.messages
    assert {(r.room_id, r.year.year): r.messages for r in got if r.messages} == want
    earned = Counter()
    for r in jobs.gift_revenue(spark, sf001).collect():
        earned[r.room_id, r.day.year] += r.revenue
    for r in got:
        assert r.revenue == earned[r.room_id, r.year.year] == sum(m.revenue for m in r.months)
        assert sum(m.messages for m in r.months) == (r.messages or 0)
        assert [m.month for m in r.months] == sorted(m.month for m in r.months)
        assert len(r.top_chatters) <= 10 and (not r.top_terms or r.top_terms[0].weight == 1)
