"""Marketplace warehouse jobs on Spark: load the star, build and refresh the report.

Entry points are in ``atelier.jobs``; the building blocks are in
``atelier.functions``, ``atelier.operators``, ``atelier.sources``,
``atelier.plans`` and ``atelier.streaming``.
"""
