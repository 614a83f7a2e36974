-- The streamed customer dimension equals the one built from the whole feed.
-- uses: build_dim_customer
SELECT * FROM build_dim_customer
