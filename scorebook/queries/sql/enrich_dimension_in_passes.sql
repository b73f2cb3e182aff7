$enrichment_passes
SELECT * FROM after_style
