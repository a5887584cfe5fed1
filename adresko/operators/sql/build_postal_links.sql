SELECT * FROM postal_links
