"""Reusable DataFrame operators; they take column names, so they fit any event table."""

from roadlens.operators.joins import checked_broadcast
from roadlens.operators.keys import sequential_ids, sorted_ids
from roadlens.operators.quality import (
    QualityGateError,
    Rule,
    evaluate_rules,
    gate,
    load_rules,
    run_checkpoint,
    verdict,
)
from roadlens.operators.ranking import frequency, ranked_summary, top_k, top_k_per_group, with_rank
from roadlens.operators.shares import class_shares
from roadlens.operators.welch import welch_t_test

__all__ = [
    "QualityGateError",
    "Rule",
    "checked_broadcast",
    "class_shares",
    "evaluate_rules",
    "frequency",
    "gate",
    "load_rules",
    "ranked_summary",
    "run_checkpoint",
    "sequential_ids",
    "sorted_ids",
    "top_k",
    "top_k_per_group",
    "verdict",
    "welch_t_test",
    "with_rank",
]
