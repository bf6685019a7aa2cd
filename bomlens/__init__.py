"""bomlens: bill-of-materials analytics on Spark.

Ingests BOM spreadsheet rows, normalises component and material codes,
computes support and confidence of component-material pairs, flags new,
rare and critical pairs, mines frequent itemsets and association rules,
and folds each quarterly delivery into a growing history.
"""

__version__ = "0.1.0"
