-- uses: positions
SELECT timestamp_sgt, lon, lat FROM positions WHERE in_singapore
