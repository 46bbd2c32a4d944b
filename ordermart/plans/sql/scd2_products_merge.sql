-- include: _product_history
SELECT *, valid_to IS NULL AS is_current FROM history
