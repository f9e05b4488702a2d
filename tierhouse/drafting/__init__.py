"""Generate landing, wide and report tables from natural-language report requests.

1. ``subjects`` joins all requests to the full catalog to find the few tables relevant to each.
2. ``wide`` defines each subject's part of its business group's single wide table.
3. ``wording`` parses a request into a report spec, or lists the terms it cannot resolve.
4. ``reports`` defines that report on top of the wide tables.
5. ``layers`` orchestrates these steps and saves the drafts as catalog records and ``SELECT`` scripts for review.
6. ``building`` loads the tables whose source databases are reachable.

Only the first step scales with catalog size and only the last with data volume; the rest scale with request count.
"""
