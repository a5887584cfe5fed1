SELECT * FROM parcel_links
