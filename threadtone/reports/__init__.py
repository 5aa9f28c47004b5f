"""Reports on opinions, discussions and audiences.

Reports take ``comments`` and ``posts`` DataFrames with one row per comment or post, including ``sentiment_label`` and
``language`` columns where required. Build these inputs from records (``threadtone.operators.records``) or read them
from the warehouse (``threadtone.warehouse.views``).
"""
