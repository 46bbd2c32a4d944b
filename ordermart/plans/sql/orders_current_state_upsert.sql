-- include: _clean_orders
SELECT * FROM current_orders
