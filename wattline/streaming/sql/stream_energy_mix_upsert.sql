-- uses: mart_energy_mix
FROM mart_energy_mix
