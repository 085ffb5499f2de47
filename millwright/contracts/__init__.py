"""Source contracts: the JSON documents that declare each feed's columns, rules and tags."""

from millwright.contracts.loading import (
    bundled_contract,
    parse_contracts,
    read_documents,
)
from millwright.contracts.model import (
    LINEAGE,
    Contract,
    ContractError,
    DeclaredColumn,
    DerivedColumn,
    Rule,
)

__all__ = [
    "LINEAGE",
    "Contract",
    "ContractError",
    "DeclaredColumn",
    "DerivedColumn",
    "Rule",
    "bundled_contract",
    "parse_contracts",
    "read_documents",
]
