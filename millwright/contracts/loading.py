"""Load contracts from a directory, a table or the bundled package resources."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from millwright.contracts.model import Contract, ContractError
from millwright.functions.sql import literals

_BUNDLED_DIR = files(__package__) / "bundled"


def bundled_contract(feed: str) -> Contract:
    """Load the bundled contract for one of the eight standard feeds."""
    return Contract.from_json(
        (_BUNDLED_DIR / f"{feed}.json").read_text(encoding="utf-8")
    )


def read_documents(spark: SparkSession, directory: str | None = None) -> DataFrame:
    """Return one `contract_json` row per JSON file in `directory` (default: bundled contracts)."""
    if directory is not None:
        text_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.json")
        return text_df.toDF("contract_json")
    bundled_json = sorted(
        entry.read_text(encoding="utf-8") for entry in _BUNDLED_DIR.iterdir()
    )
    return spark.sql(
        f"SELECT explode(array({literals(bundled_json)})) AS contract_json"
    )


def parse_contracts(contracts_df: DataFrame) -> dict[str, Contract]:
    """Parse contract documents into a dict keyed by feed name.

    They are collected because they are configuration (one row per feed) needed to build the plans.
    """
    contracts: dict[str, Contract] = {}
    for row in contracts_df.select("contract_json").collect():
        contract = Contract.from_json(row.contract_json)
        if contract.name in contracts:
            raise ContractError(f"{contract.name} has more than one contract")
        contracts[contract.name] = contract
    return dict(sorted(contracts.items()))
