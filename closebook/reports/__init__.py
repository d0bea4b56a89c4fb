"""Finance reports.

Reports that take facts accept any DataFrame with the mart's measures (``pnl_month``,
``revenue_eur``, ``expense_eur``, ``ledger_line_count``) and the report's grouping columns: either
a stored mart or weighted P&L lines. Reports that take weighted lines require the format described
in :mod:`closebook.operators.weighted`.
"""
