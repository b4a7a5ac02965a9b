-- uses: hawker_centres
SELECT name, num_cooked_food_stalls,
    printf('Singapore hawker centre with %d food stalls', ifnull(num_cooked_food_stalls, 0)) AS location_description
FROM hawker_centres
