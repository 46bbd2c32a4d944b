-- include: _lifetime_value
SELECT * FROM clv
