-- uses: credited_works
SELECT * FROM credited_works WHERE credit = 'confident' AND category = 'article'
