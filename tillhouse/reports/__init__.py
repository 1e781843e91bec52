"""Read-only analytical reports.

Reports that take ``facts`` require the columns ``branch_key``, ``source_system``, ``sale_uid``,
``customer_uid``, ``product_uid``, ``sale_date``, ``quantity`` and ``line_total``. Both
``Warehouse.with_uids`` and ``plans.facts.build_facts_from_branches`` provide them.
"""
