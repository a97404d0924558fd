"""Validate raw sessions and write a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfarer.operators import quality
from wayfarer.session import materialize


def validate_sessions(sessions: DataFrame, users: DataFrame, output_dir: str) -> DataFrame:
    """Check every session, write ``clean_sessions`` and ``quarantine`` under ``output_dir``, and
    return the (session_id, problem) table."""
    checked = materialize(quality.checked_sessions(sessions, users))
    quality.clean_sessions(checked, sessions.columns).write.mode("overwrite").parquet(f"{output_dir}/clean_sessions")
    quality.quarantined_sessions(checked, sessions.columns).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return quality.session_problems(checked)
