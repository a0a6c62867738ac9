"""Pure DataFrame -> DataFrame operators, grouped by subject.

tracking   conveyor messages -> position state
devices    device files, dictionaries, project orders
defects    per-inspection defect summary, incremental pieces, retention
registry   station passes -> one row per body
warehouse  facts, dimensions and marts
analytics  trend and comparison queries
quality    data-quality and reconciliation checks
"""
