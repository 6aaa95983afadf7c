-- The raw offers with their tenant.
SELECT *, 'Acme' AS global_nickname FROM offers_untyped
