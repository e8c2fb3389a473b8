-- uses: chain
SELECT address, anchor FROM links
