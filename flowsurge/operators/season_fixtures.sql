-- The 2025-2026 league fixtures.
SELECT * FROM fixtures WHERE season = '2025-2026' AND type = 'PL'
