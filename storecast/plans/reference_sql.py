"""Access to the reference SQL kept beside each plan module.

Each ``<name>.sql`` file is a standalone query over views named ``pos_sales``,
``store_master``, ``promo_periods`` and ``sales_csv``.  It states what the plan of the same
name returns and serves as an independent check of it.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = (
    "storecast.plans.sales",
    "storecast.plans.ingest",
    "storecast.plans.promotions",
    "storecast.plans.features",
    "storecast.plans.baselines",
    "storecast.plans.forecasts",
)


def reference_sql(name: str) -> str:
    """The reference SQL of the plan ``name``."""
    for pkg in _PACKAGES:
        try:
            f = resources.files(pkg).joinpath(f"{name}.sql")
        except ModuleNotFoundError:
            continue
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    """Every plan name with reference SQL, mapped to the SQL text."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        try:
            root = resources.files(pkg)
        except ModuleNotFoundError:
            continue
        for f in root.iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
