"""Reports on the loaded data: sales, customers, products, reviews, charts and loans.

String keys are matched exactly, amounts are exact decimals, and input rows are not deduplicated.
"""
