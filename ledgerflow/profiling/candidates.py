"""Candidate join keys between the three billing tables."""

from itertools import combinations

from ledgerflow.profiling.relations import Relation, key

# The integer columns of each table, with the tables ordered from child to parent.
ID_COLUMNS = {
    "invoice": ("invoiceid", "userid", "relid"),
    "hosting": ("id", "userid", "packageid"),
    "domain": ("id", "userid"),
}

SINGLE_COLUMN_CANDIDATES = [
    Relation(key(child, child_column), key(parent, parent_column))
    for child, parent in combinations(ID_COLUMNS, 2)
    for child_column in ID_COLUMNS[child]
    for parent_column in ID_COLUMNS[parent]
]

# Composite keys by which an invoice line might reference a product and its user.
TWO_COLUMN_CANDIDATES = [
    Relation(key("invoice", "relid", "userid"), key("hosting", "id", "userid")),
    Relation(key("invoice", "invoiceid", "userid"), key("hosting", "id", "userid")),
    Relation(key("invoice", "userid", "relid"), key("domain", "userid", "id")),
    Relation(key("invoice", "invoiceid", "userid"), key("domain", "userid", "id")),
    Relation(key("invoice", "userid", "invoiceid"), key("domain", "userid", "id")),
    Relation(key("invoice", "userid", "relid"), key("domain", "id", "userid")),
    Relation(key("invoice", "invoiceid", "relid"), key("domain", "id", "userid")),
]

BILLED_PRODUCT_CANDIDATES = [
    Relation(key("invoice", "relid", "userid"), key(parent, "id", "userid"))
    for parent in ("hosting", "domain")
]
