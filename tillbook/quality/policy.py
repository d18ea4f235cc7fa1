"""Data quality policy: the checks to run on a table and which failures can stop a run."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from decimal import Decimal
from pathlib import Path

from tillbook.functions.dates import ISO_DATE
from tillbook.quality.checks import (
    BusinessRules,
    Check,
    Freshness,
    ReferentialIntegrity,
    NullRate,
    RecordCount,
    ValueRule,
)
from tillbook.schema import KEY_COLUMNS, REGIONS
from tillbook.sources.tables import Warehouse

# Default thresholds for sales tables.
RECORD_COUNT_CHECK = RecordCount(minimum=100, max_variance=0.10)
KEY_NULL_RATE_CHECK = NullRate(columns=KEY_COLUMNS, limit=0.05)
SALES_FRESHNESS_CHECK = Freshness("sale_date", ISO_DATE, max_age_hours=24)
SALES_RULES = BusinessRules(
    {
        "sale_amount": ValueRule(minimum=Decimal("0.01"), maximum=100000),
        "region": ValueRule(allowed_values=REGIONS),
    }
)
CRITICAL_CHECKS = frozenset({"record_count", "null_percentage", "data_freshness"})

_CHECK_NAMES = {
    check_cls.name
    for check_cls in (
        RecordCount,
        NullRate,
        Freshness,
        BusinessRules,
        ReferentialIntegrity,
    )
}


@dataclass(frozen=True)
class QualityPolicy:
    """Data quality checks to run. Only those listed in `critical` determine the overall status."""

    checks: tuple[Check, ...] = (
        RECORD_COUNT_CHECK,
        KEY_NULL_RATE_CHECK,
        SALES_FRESHNESS_CHECK,
        SALES_RULES,
    )
    critical: frozenset[str] = CRITICAL_CHECKS

    def with_check(self, check: Check) -> "QualityPolicy":
        """Return a copy of this policy with `check` appended."""
        return replace(self, checks=(*self.checks, check))

    @classmethod
    def from_file(
        cls, path: str | Path, warehouse: Warehouse | None = None
    ) -> "QualityPolicy":
        """Load a policy from a TOML file. See `from_mapping` for the config format."""
        return cls.from_mapping(
            tomllib.loads(Path(path).read_text(encoding="utf-8")), warehouse
        )

    @classmethod
    def from_mapping(
        cls, config: Mapping, warehouse: Warehouse | None = None
    ) -> "QualityPolicy":
        """Build a policy by applying `config` overrides to the defaults.

        Each section is keyed by check name and overrides that check's thresholds; setting the
        section to `false` disables the check. `business_rules` maps columns to rules and replaces
        the default rules. `referential_integrity` lists the `table` and `keys` of each dimension
        table in `warehouse`. `critical` lists the checks that determine the overall status.
        """
        critical = frozenset(config.get("critical", CRITICAL_CHECKS))
        unknown = sorted(({*config} - {"critical"} | critical) - _CHECK_NAMES)
        if unknown:
            raise ValueError(
                f"Unknown checks {unknown}; choose from {sorted(_CHECK_NAMES)}"
            )

        checks: list[Check] = [
            _apply_overrides(default_check, config.get(default_check.name, {}))
            for default_check in (
                RECORD_COUNT_CHECK,
                KEY_NULL_RATE_CHECK,
                SALES_FRESHNESS_CHECK,
            )
            if config.get(default_check.name) is not False
        ]
        if BusinessRules.name not in config:
            checks.append(SALES_RULES)
        elif rules := config[BusinessRules.name]:
            column_rules = {
                column: _apply_overrides(ValueRule(), rule)
                for column, rule in rules.items()
            }
            checks.append(BusinessRules(column_rules))
        for dimension in config.get(ReferentialIntegrity.name) or ():
            if warehouse is None:
                raise ValueError(
                    f"{ReferentialIntegrity.name} needs a warehouse to find its tables in"
                )
            checks.append(
                ReferentialIntegrity(
                    warehouse.table(dimension["table"]).read(), dimension["keys"]
                )
            )
        return cls(tuple(checks), critical)


def _apply_overrides[Limits](defaults: Limits, overrides: Mapping) -> Limits:
    field_names = [field.name for field in fields(defaults)]
    if unknown := sorted({*overrides} - {*field_names}):
        raise ValueError(f"Unknown settings {unknown}; choose from {field_names}")
    return replace(defaults, **overrides)
