-- uses: block_versions
SELECT * EXCLUDE (recency) FROM block_versions WHERE recency = 1
