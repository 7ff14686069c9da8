"""Reusable DataFrame transformations.

Most take a *purchase log*: one row per ``(client_id, offer_id)`` with ``product_id`` and ``issue_date``, all
non-null. A client's purchases are ordered by ``issue_date``, then ``offer_id``. Many operators scan their input
more than once, so pass a stored or materialized table to avoid recomputing a long lineage.
"""
