"""Replay the mixed request feed, validating each request against the effects of all earlier ones.

The feed splits into four independent parts: donations, expenses, tasks, and volunteers together
with their participations. Donations and tasks need only the standard batch operators. In the
other two, verdicts depend on each other across keys and are resolved by fixed-point iteration.
"""

from almoner.operators.replay.expenses import replay_expenses
from almoner.operators.replay.journal import (
    journal_of_changes,
    journal_of_closings,
    journal_of_other_requests,
)
from almoner.operators.replay.lookups import answer_lookups
from almoner.operators.replay.volunteering import replay_volunteering

__all__ = [
    "answer_lookups",
    "journal_of_changes",
    "journal_of_closings",
    "journal_of_other_requests",
    "replay_expenses",
    "replay_volunteering",
]
