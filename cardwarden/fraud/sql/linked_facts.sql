-- uses: facts_with_all_versions
-- Each fact with every combination of card, account and client versions in force.
SELECT * FROM facts_with_all_versions WHERE in_force
