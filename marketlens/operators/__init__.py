"""DataFrame -> DataFrame operators over quotes, snapshots and histories.

- ``normalize``: raw quotes to the 16-field snapshot schema; the top-n universe
- ``snapshot``: questions about the newest cycle (rankings, totals, shares)
- ``panels``: dashboard charts and cards, per snapshot or per cycle
- ``history``: per-cycle questions over the whole history
- ``audits``: fetch pages, missing and late cycles, repeated quotes
- ``merge``: the per-id current table
- ``movement``: changes between consecutive cycles
- ``sequence``: values carried along a global order, block by block
"""
