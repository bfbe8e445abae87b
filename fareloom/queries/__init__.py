"""Entry points for every job and report: ``query(spark, store)``, where ``store`` is a landing store directory.

Queries write their tables to scratch space, which lasts until the application ends. To persist them,
call the jobs in ``fareloom.plans`` and ``fareloom.streaming`` with your own output root.
"""
