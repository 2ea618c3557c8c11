"""Settings of a migration and validation run."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields

from ferryman.functions.columns import COUNTRY_MAP, STATUS_MAP
from ferryman.operators.compare import DEFAULT_THRESHOLD
from ferryman.operators.judge import HttpJudgeClient


@dataclass(frozen=True)
class Settings:
    """The defaults are those of a run without a settings file."""

    # Raw order status to migrated status, matched exactly; others become null.
    status_map: Mapping[str, str] = field(default_factory=lambda: dict(STATUS_MAP))
    # Trimmed and lower-cased country to its migrated form; others stay lower-cased.
    country_map: Mapping[str, str] = field(default_factory=lambda: dict(COUNTRY_MAP))
    # Data policies: what must not be migrated unless it is allowed.
    allow_null_customer_email: bool = False
    allow_duplicate_customer_id: bool = False
    # Least score of names and statuses that count as the same.
    similarity_threshold: float = DEFAULT_THRESHOLD
    # With the judge on, every order of the target is judged by the model; else a sample by the offline rule.
    judge: bool = False
    sample_size: int = 3
    judge_model: str = "llama3"
    judge_address: str = "http://localhost:11434"
    judge_timeout_seconds: float = 120.0

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Settings from a JSON object that names some of the fields."""
        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        unknown = set(given) - {f.name for f in fields(cls)}
        if unknown:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        return cls(**given)

    def client_factory(self) -> Callable[[], HttpJudgeClient]:
        address, model, timeout = self.judge_address, self.judge_model, self.judge_timeout_seconds
        return lambda: HttpJudgeClient(address, model, timeout)
