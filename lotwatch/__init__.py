"""Spark jobs for a used-car classifieds site: extract ads from stored pages, detect new and
re-priced ads, clean and upsert them into a listings table, and compute market marts."""
