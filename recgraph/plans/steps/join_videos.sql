-- uses: edge_candidates
SELECT DISTINCT * FROM edge_candidates
